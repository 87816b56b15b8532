"""Vectorised word handling shared by the text operators.

Texts are handled as UTF-8 bytes: every byte of a non-ASCII character is at least 0x80, so
a table of 256 entries states exactly which characters belong to words and how A-Z is
lower-cased. A batch of texts becomes one byte array of words, each followed by one space,
which makes any run of words a contiguous slice that can be hashed without building strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

CHUNK_BYTES = 1 << 20
#: Stands for U+0000 while 0 marks separators; UTF-8 never has this byte.
_NUL = 0xFF
_BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_table(separators: Iterable[int], lower: bool = True) -> np.ndarray:
    """Byte -> byte of a word (A-Z lower-cased), or 0 for a byte that separates words."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[0] = _NUL
    table[list(separators)] = 0
    return table


#: Words are runs without space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = byte_table([0x20, *range(0x09, 0x0E)])
#: Words are runs of letters and digits; every character beyond ASCII counts as a letter.
ALPHANUMERIC = byte_table([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


class Words(NamedTuple):
    """Words of a batch: ``data[starts[i]:ends[i]]``; text t has the words first[t]..first[t + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def split_words(texts: list[str | None], table: np.ndarray = WHITESPACE) -> Words:
    """Split texts (None: empty) into words by ``table``."""
    raw = [(t or "").encode() for t in texts]
    joined = np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])]).astype(np.int64)
    mapped = table[joined]
    mapped[offsets[1:] - 1] = 0
    inside = mapped > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside]).astype(np.int8)))
    begins, stops = edges[0::2], edges[1::2]
    lengths = stops - begins
    keep = inside.copy()
    keep[stops] = True
    data = mapped[keep]
    starts = np.cumsum(lengths + 1) - lengths - 1
    data[starts + lengths] = 32
    data[data == _NUL] = 0
    return Words(data, starts, starts + lengths, np.searchsorted(begins, offsets))


_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS.get("base", ())) < n:
        for name, factor in (("base", _BASE), ("inverse", np.uint64(pow(int(_BASE), -1, 1 << 64)))):
            factors = np.full(max(n, 1 << 16), factor, dtype=np.uint64)
            factors[0] = 1
            _POWERS[name] = np.cumprod(factors, dtype=np.uint64)
    return _POWERS["base"][:n], _POWERS["inverse"][:n]


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the slices, equal for equal bytes wherever they stand."""
    base, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * base[:-1], out=sums[1:])
    h = (sums[ends] - sums[starts]) * inverse[starts]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def annotate(docs: DataFrame, text_col: str, added: T.StructType,
             make: Callable[[], Callable[[list[str | None]], list]], keep: list[str] | None = None,
             chunk: int = CHUNK_BYTES) -> DataFrame:
    """Add columns computed from the text, chunk by chunk, without a shuffle.

    ``make()`` runs once a task and returns a function from texts to one list for each added
    column. ``keep`` names the columns to return beside them (default: all); a column with an
    added column's name, in any case, is replaced.
    """
    names = {f.name.lower() for f in added.fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names]
    slim = docs.select(*[docs[f"`{c}`"] for c in kept], docs[f"`{text_col}`"].alias("text to read"))
    schema = T.StructType([*[slim.schema[c] for c in kept], *added.fields])
    kinds = [to_arrow_type(f.dataType) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            begin = 0
            for rows in _spans(texts, chunk):
                part = batch.slice(begin, rows)
                columns = compute(texts.slice(begin, rows).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *[pa.array(c, type=k) for c, k in zip(columns, kinds, strict=True)]],
                    names=schema.fieldNames())
                begin += rows

    return slim.mapInArrow(run, schema)


def _spans(texts: pa.Array, chunk: int) -> list[int]:
    """Row counts of consecutive slices of about ``chunk`` bytes each; only one longer text exceeds it."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    return np.unique(np.cumsum(sizes, dtype=np.int64) // chunk, return_counts=True)[1].tolist()
