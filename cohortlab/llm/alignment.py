"""Which tokens of one tokenizer correspond to which of another, over a whole corpus.

Where tokens of both tokenizers end at the same byte, a text is cut into groups. Every token of
the first tokenizer is linked with every token of the second in its group. The corpus then tells
how many documents hold each pair of token ids linked, and each document how usual its links are.

Documents are numbered within blocks of about ``BLOCK_BYTES`` of text. Each pair of ids has an
inverted list in each block: compressed bitmaps of documents, one for every binary digit of the
number of links. The union of these planes counts the documents, and their weighted sizes count
the links. Only the counts are summed over all blocks; they are then carried back along the same
bitmaps to the documents. So no step lists the links of a text one by one outside its own task,
and a pair found everywhere has one row per block.

Both tokenizers see a text with a space before it, written there by the caller for the first and
by the second itself. A null or empty text, and one that either tokenizer doesn't give back byte
for byte, has no tokens: its counts are zero and its digest is empty. Repeated rows count as
documents of their own. An empty table gives no rows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortlab.llm.tokens import _pick as pick

#: Text and documents of a block at most; one longer text makes a block of its own.
BLOCK_BYTES, BLOCK_DOCS = 6 << 20, 1 << 14
_SPACE_MARK = "▁"


def _ends(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class Side(NamedTuple):
    """Token ids end to end and the number of tokens of each unit."""

    ids: np.ndarray
    counts: np.ndarray


class Units(NamedTuple):
    """Distinct units of text with their tokens: counts, groups in writing, and linked ids."""

    valid: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: pa.Array
    #: Unit u has the pairs first[u]..first[u + 1], each an id of both sides and a number of links.
    first: np.ndarray
    a: np.ndarray
    b: np.ndarray
    links: np.ndarray


class Aligner:
    """Encodes with both tokenizers, each distinct unit once.

    A unit is a run of spaces and all that follows up to a space behind a visible character. The
    first tokenizer splits there by its pattern. The second has no piece with a space behind
    another character; if it had one, whole texts would be the units.
    """

    def __init__(self, byte_level_json: str, piece_model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self._first = Tokenizer.from_str(byte_level_json)
        self._first.encode_special_tokens = True
        self._second = SentencePieceProcessor(model_proto=piece_model)
        byte_of = self._byte_letters()
        vocabulary = self._first.get_vocab()
        tokens = {i: bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode() for t, i in vocabulary.items()}
        pieces = [self._second.id_to_piece(i) for i in range(self._second.get_piece_size())]
        self._bytes = [self._table([tokens.get(i, b"") for i in range(max(tokens) + 1)]),
                       self._table([self._piece_bytes(i, p) for i, p in enumerate(pieces)])]
        self._splits = not any(re.search(f"[^{_SPACE_MARK}]{_SPACE_MARK}", p) for p in pieces)

    @staticmethod
    def _byte_letters() -> dict[str, int]:
        """The letter that stands for each byte: itself if it is visible, else the next one from U+0100 on."""
        visible = [b for b in range(256) if chr(b) in ByteLevel.alphabet()]
        hidden = [b for b in range(256) if b not in visible]
        return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}

    def _piece_bytes(self, i: int, piece: str) -> bytes:
        return bytes([int(piece[1:-1], 16)]) if self._second.is_byte(i) else piece.replace(_SPACE_MARK, " ").encode()

    @staticmethod
    def _table(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(b"".join(tokens), dtype=np.uint8), _ends(np.array([len(t) for t in tokens]))

    def cut(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Distinct units, the number of each unit, and where the units of each text begin.

        Each text begins with the space before it.
        """
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        borders = _ends(np.array([len(t) for t in texts], dtype=np.int64))
        begins = np.zeros(len(data) + 1, dtype=bool)
        if self._splits:
            at = np.flatnonzero(data[3:] == 32) + 3
            before, third = data[at - 1], data[at - 3]
            # White space beyond ASCII ends in one of these bytes; so do some characters that then stay in one unit.
            wide = np.isin(before, [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
            blank = (before <= 32) | (wide & ((data[at - 2] == 0xC2) | ((third >= 0xE1) & (third <= 0xE3))))
            begins[at[~blank]] = True
            # A text's last space isn't a unit of its own: the second tokenizer would add another.
            begins[borders[1:] - 1] = False
        begins[borders] = True
        starts = np.flatnonzero(begins[:-1])
        offsets = np.append(starts, len(data)).astype(np.int32)
        units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        return units.dictionary, units.indices.to_numpy(), np.searchsorted(starts, borders)

    def _encode(self, units: list[str]) -> tuple[Side, Side]:
        first = [e.ids for e in self._first.encode_batch_fast(units, add_special_tokens=False)]
        second = self._second.encode([u[1:] for u in units], num_threads=1) if units else []
        return tuple(Side(np.fromiter((i for ids in side for i in ids), np.int64), np.array(list(map(len, side)), np.int64))
                     for side in (first, second))

    def _gives_back(self, side: Side, table: tuple[np.ndarray, np.ndarray], units: pa.Array) -> np.ndarray:
        """Whether the tokens of each unit are its bytes."""
        data, lengths = pick(*table, side.ids)
        found = np.diff(_ends(lengths)[_ends(side.counts)])
        want = pc.binary_length(units).to_numpy().astype(np.int64)
        same = found == want
        raw = np.frombuffer(b"".join(units.cast(pa.binary()).to_pylist()), dtype=np.uint8)
        of_found, of_want = np.repeat(same, found), np.repeat(same, want)
        wrong = np.flatnonzero(data[of_found] != raw[of_want])
        same[np.flatnonzero(same)[np.searchsorted(_ends(want[same]), wrong, side="right") - 1]] = False
        return same

    def align(self, units: pa.Array) -> Units:
        """Groups and links of distinct units; those that aren't given back have none."""
        sides = self._encode(units.to_pylist())
        valid = np.logical_and(*[self._gives_back(s, t, units) for s, t in zip(sides, self._bytes, strict=True)])
        sides = [Side(s.ids[np.repeat(valid, s.counts)], np.where(valid, s.counts, 0)) for s in sides]
        ends = [np.cumsum(np.diff(t[1])[s.ids]) for s, t in zip(sides, self._bytes, strict=True)]
        both = np.zeros((2, max(e[-1] if len(e) else 0 for e in ends) + 1), dtype=bool)
        both[0, ends[0]] = both[1, ends[1]] = True
        shared = np.flatnonzero(both[0] & both[1])
        group = [np.searchsorted(shared, e) for e in ends]
        lengths = np.where(valid, pc.binary_length(units).to_numpy(), 0)
        n_groups = np.diff(np.searchsorted(shared, _ends(lengths), side="right"))
        # Equal ids of a group are linked together, so that their number doesn't multiply the work.
        (ga, a, na), (gb, b, nb) = (self._distinct(g, s.ids) for g, s in zip(group, sides, strict=True))
        size_b, start_b = np.bincount(gb, minlength=len(shared)), np.searchsorted(gb, np.arange(len(shared)))
        times = size_b[ga]
        left = np.repeat(np.arange(len(ga)), times)
        right = np.arange(len(left)) - np.repeat(_ends(times)[:-1], times) + np.repeat(start_b[ga], times)
        unit = np.searchsorted(_ends(n_groups), ga[left], side="right") - 1
        return Units(valid, sides[0].counts, sides[1].counts, n_groups, self._written(group, sides, n_groups),
                     np.searchsorted(unit, np.arange(len(units) + 1)), a[left], b[right], na[left] * nb[right])

    @staticmethod
    def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, counts = np.unique(group << 32 | ids, return_counts=True)
        return keys >> 32, keys & 0xFFFFFFFF, counts

    @staticmethod
    def _written(group: list[np.ndarray], sides: list[Side], n_groups: np.ndarray) -> pa.Array:
        """The groups of each unit as ``a1,a2|b1;a3|b2,b3``."""
        total = int(n_groups.sum())
        halves = [pc.binary_join(pa.ListArray.from_arrays(
            pa.array(np.searchsorted(g, np.arange(total + 1)).astype(np.int32)), pa.array(s.ids).cast(pa.string())), ",")
            for g, s in zip(group, sides, strict=True)]
        return pc.binary_join(pa.ListArray.from_arrays(
            pa.array(_ends(n_groups).astype(np.int32)), pc.binary_join_element_wise(*halves, "|")), ";")


@lru_cache(maxsize=1)
def _aligner(byte_level_json: str, piece_model: bytes) -> Aligner:
    """The worker's tokenizers, kept from one task to the next."""
    return Aligner(byte_level_json, piece_model)


def pack_bitmaps(rows: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The distinct rows and a compressed bitmap of the documents of each; both are sorted by row, then document.

    A short set is a list of 16-bit numbers, and one that would take more than all bits is those bits.
    """
    found, first, sizes = np.unique(rows, return_index=True, return_counts=True)
    dense = 2 * sizes >= BLOCK_DOCS // 8
    spots = np.flatnonzero(dense)
    bits = np.zeros((len(spots), BLOCK_DOCS), dtype=bool)
    of_dense = np.repeat(dense, sizes)
    bits[np.repeat(np.arange(len(spots)), sizes[dense]), docs[of_dense]] = True
    lengths = np.where(dense, BLOCK_DOCS // 8, 2 * sizes)
    into_dense, data = np.repeat(dense, lengths), np.empty(lengths.sum(), dtype=np.uint8)
    data[into_dense] = np.packbits(bits, axis=1).ravel()
    data[~into_dense] = docs[~of_dense].astype("<u2").view(np.uint8)
    return found, pa.BinaryArray.from_buffers(
        pa.binary(), len(found), [None, pa.py_buffer(_ends(lengths).astype(np.int32)), pa.py_buffer(data)])


def unpack_bitmaps(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bitmap and document of every bit that is set."""
    lengths = pc.binary_length(bitmaps).to_numpy()
    dense = lengths == BLOCK_DOCS // 8
    short = np.frombuffer(b"".join(bitmaps.filter(pa.array(~dense)).to_pylist()), dtype="<u2")
    full = np.frombuffer(b"".join(bitmaps.filter(pa.array(dense)).to_pylist()), dtype=np.uint8).reshape(-1, BLOCK_DOCS // 8)
    rows, docs = np.nonzero(np.unpackbits(full, axis=1))
    return (np.concatenate([np.repeat(np.flatnonzero(~dense), lengths[~dense] // 2), np.flatnonzero(dense)[rows]]),
            np.concatenate([short, docs]).astype(np.int64))


#: Rows of a written alignment describe either a document or one plane of a pair's documents in a block.
_DOCUMENT = ["block", "doc", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
_PLANE = ["block", "a", "b", "plane", "n_docs", "n_links", "bitmap"]
_TYPES = {"block": T.LongType(), "doc": T.IntegerType(), "n_a": T.LongType(), "n_b": T.LongType(), "n_groups": T.LongType(),
          "n_links": T.LongType(), "groups_sha256": T.StringType(), "a": T.IntegerType(), "b": T.IntegerType(),
          "plane": T.IntegerType(), "n_docs": T.LongType(), "bitmap": T.BinaryType()}


def align_block(aligner: Aligner, texts: list[str | None]) -> tuple[list, list]:
    """Columns for the documents of a block (after the first two) and for its pairs (after the first)."""
    units, numbers, first = aligner.cut([f" {t}".encode() if t else b"" for t in texts])
    found = aligner.align(units)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    valid = np.diff(first) > 0
    valid[doc[~found.valid[numbers]]] = False
    keep = valid[doc]
    doc, numbers = doc[keep], numbers[keep]
    borders = np.searchsorted(doc, np.arange(len(texts) + 1))
    written = pc.binary_join(pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), found.groups.take(pa.array(numbers))), ";")
    digests = [sha256(w.encode()).hexdigest() if v else "" for w, v in zip(written.to_pylist(), valid.tolist(), strict=True)]
    links = np.add.reduceat(np.append(found.links, 0), found.first[:-1]) * (np.diff(found.first) > 0)
    sums = [np.diff(_ends(c[numbers])[borders]) for c in (found.n_a, found.n_b, found.n_groups, links)]

    once, times = np.unique(doc << 32 | numbers, return_counts=True)
    rows, lengths = pick(np.arange(len(found.a)), found.first, once & 0xFFFFFFFF)
    pairs, pair = np.unique(found.a << 32 | found.b, return_inverse=True)
    keys, place = np.unique(pair[rows] << 32 | np.repeat(once >> 32, lengths), return_inverse=True)
    multiplicity = np.zeros(len(keys), dtype=np.int64)
    np.add.at(multiplicity, place, found.links[rows] * np.repeat(times, lengths))
    pair, doc = keys >> 32, keys & 0xFFFFFFFF
    planes = []
    for plane in range(int(multiplicity.max(initial=0)).bit_length()):
        has = multiplicity >> plane & 1 > 0
        # A document counts in the lowest plane that has it, so the sizes add up to the union's.
        new = has & (multiplicity & ((1 << plane) - 1) == 0)
        held, bitmaps = pack_bitmaps(pair[has], doc[has])
        n_docs, size = (np.bincount(pair[of], minlength=len(pairs))[held] for of in (new, has))
        planes.append([pairs[held] >> 32, pairs[held] & 0xFFFFFFFF, np.full(len(held), plane), n_docs, size << plane, bitmaps])
    return [*sums, digests], planes


def write_alignment(docs: DataFrame, path: str, byte_level_json: str, piece_model: str, *, id_col: str = "doc_id",
                    text_col: str = "text") -> None:
    """Encode every text once with both tokenizers and write documents and pair bitmaps to ``path``."""
    with open(byte_level_json, encoding="utf-8") as a, open(piece_model, "rb") as b:
        models = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    slim = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    schema = T.StructType([slim.schema["id"], *[T.StructField(n, t) for n, t in _TYPES.items()]])

    def rows(arrow: pa.Schema, length: int, columns: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.nulls(length, f.type) if (c := columns.get(f.name)) is None else c if isinstance(c, pa.Array) else pa.array(c, f.type)
             for f in arrow], schema=arrow)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(*models.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            arrow = pa.schema([batch.schema.field(0), *[pa.field(n, _ARROW[t]) for n, t in _TYPES.items()]])
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            number = np.maximum(np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES, 0)
            begin = 0
            for n in np.unique(number, return_counts=True)[1].tolist():
                for start in range(begin, begin + n, BLOCK_DOCS):
                    part = batch.slice(start, min(BLOCK_DOCS, begin + n - start))
                    of_docs, planes = align_block(aligner, part.column(1).to_pylist())
                    size = part.num_rows
                    values = [np.full(size, block), np.arange(size), *of_docs]
                    yield rows(arrow, size, {"id": part.column(0)} | dict(zip(_DOCUMENT, values, strict=True)))
                    for plane in planes:
                        size = len(plane[0])
                        yield rows(arrow, size, dict(zip(_PLANE, [np.full(size, block), *plane], strict=True)))
                    block += 1
                begin += n

    slim.mapInArrow(encode, schema).write.parquet(path)


_ARROW = {T.LongType(): pa.int64(), T.IntegerType(): pa.int32(), T.StringType(): pa.string(), T.BinaryType(): pa.binary()}


def pair_counts(spark: SparkSession, path: str) -> DataFrame:
    """For every pair of linked ids a, b: documents that hold it, links, and whether no other b has more for this a."""
    planes = spark.read.parquet(path).where("a IS NOT NULL")
    counts = planes.groupBy("a", "b").agg(F.sum("n_docs").alias("documents"), F.sum("n_links").alias("links"))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def _carry_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of pairs over the documents of each block; the rows come sorted by block."""
    names = ["block", "doc", "n_best", "count_sum"]
    current, sums = None, np.zeros((2, BLOCK_DOCS), dtype=np.int64)

    def result() -> pa.RecordBatch:
        docs = np.flatnonzero(sums[1])
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), current)), pa.array(docs.astype(np.int32)),
                                           pa.array(sums[0, docs]), pa.array(sums[1, docs])], names=names)

    for batch in batches:
        blocks, plane, documents, best = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        rows, docs = unpack_bitmaps(batch.column(4))
        order = np.argsort(rows, kind="stable")
        rows, docs = rows[order], docs[order]
        found, begins = np.unique(blocks, return_index=True)
        for block, begin, end in zip(found.tolist(), begins, [*begins[1:], len(blocks)], strict=True):
            if block != current:
                if current is not None:
                    yield result()
                current, sums[:] = block, 0
            part = slice(*np.searchsorted(rows, [begin, end]))
            of = rows[part]
            np.add.at(sums[0], docs[part], best[of].astype(np.int64) << plane[of])
            np.add.at(sums[1], docs[part], documents[of] << plane[of])
    if current is not None:
        yield result()


def document_scores(spark: SparkSession, path: str, pairs: DataFrame) -> DataFrame:
    """Each document's counts, with links that are the best of their first id, and the documents of all its links' pairs.

    The bitmaps meet the counts of their pairs and are then dealt by block.
    """
    rows = spark.read.parquet(path)
    weighed = (rows.where("a IS NOT NULL").join(pairs, ["a", "b"])
               .select("block", F.col("plane").cast("long").alias("plane"), "documents", "best", "bitmap"))
    sums = (weighed.repartition("block").sortWithinPartitions("block")
            .mapInArrow(_carry_back, "block long, doc int, n_best long, count_sum long"))
    kept = rows.where("a IS NULL").select("id", *_DOCUMENT)
    none = F.lit(0).cast("long")
    return (kept.join(sums, ["block", "doc"], "left").drop("block", "doc")
            .withColumns({c: F.coalesce(c, none) for c in ("n_best", "count_sum")}))
