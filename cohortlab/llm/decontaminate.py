"""Benchmark decontamination: find training text that repeats benchmark items word for word.

The benchmark's windows of ``window`` normalised words are broadcast as a sorted array of
hashes. Each task slides over its documents' words, looks every window up, and compares the
bytes of those whose hash is present, so a hash collision is never reported. The training
text isn't shuffled. A benchmark of more than ``broadcast_words`` words is read in parts of that
size, one at a time; each pass is written before the next begins.

Null and empty texts have no words and are clean. Items without words find nothing, items
equal in text are each reported, and repeated documents are judged one by one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.text import ALPHANUMERIC, annotate, slice_hashes, split_words
from cohortlab.session import new_run_dir
from cohortlab.sources.stage import materialize_stage

WINDOW = 13
BROADCAST_WORDS = 4_000_000
_SPANS = "array<struct<first:int,stop:int,item_id:string>>"


def _windows(items: list[tuple[str, str | None]], window: int) -> dict[int, dict[int, dict[bytes, list[str]]]]:
    """Window length in words -> hash -> words -> items that have the window."""
    found: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    words = split_words([text for _, text in items], ALPHANUMERIC)
    for i, (item, _) in enumerate(items):
        first, stop = words.first[i], words.first[i + 1]
        length = min(window, stop - first)
        if length:
            starts, ends = words.starts[first:stop - length + 1], words.ends[first + length - 1:stop]
            for h, a, b in zip(slice_hashes(words.data, starts, ends).tolist(), starts, ends, strict=True):
                owners = found[int(length)][h][words.data[a:b].tobytes()]
                if item not in owners[-1:]:
                    owners.append(item)
    return {n: {h: dict(w) for h, w in by_hash.items()} for n, by_hash in found.items()}


def _scanner(windows: dict) -> Callable[[list[str | None]], list]:
    """A function from texts to their word counts and to the spans of words that items cover."""
    hashes = {n: np.sort(np.fromiter(by_hash, dtype=np.uint64, count=len(by_hash))) for n, by_hash in windows.items()}

    def scan(texts: list[str | None]) -> list:
        words = split_words(texts, ALPHANUMERIC)
        spans: list[list[dict]] = [[] for _ in texts]
        for n, known in hashes.items():
            if len(words.starts) < n:
                continue
            starts, ends = words.starts[:len(words.starts) - n + 1], words.ends[n - 1:]
            h = slice_hashes(words.data, starts, ends)
            at = np.flatnonzero(known[np.minimum(np.searchsorted(known, h), len(known) - 1)] == h)
            doc = np.searchsorted(words.first, at, side="right") - 1
            whole = at + n <= words.first[doc + 1]  # not reaching into the next text
            last: dict[tuple[int, str], dict] = {}
            for i, d in zip(at[whole].tolist(), doc[whole].tolist(), strict=True):
                begin = i - int(words.first[d])
                for item in windows[n][int(h[i])].get(words.data[starts[i]:ends[i]].tobytes(), ()):
                    span = last.get((d, item))
                    if span and begin <= span["stop"]:
                        span["stop"] = begin + n
                    else:
                        last[d, item] = {"first": begin, "stop": begin + n, "item_id": item}
                        spans[d].append(last[d, item])
        return [np.diff(words.first), spans]

    return scan


def _covered(spans: Column) -> Column:
    """Number of words in the union of the spans."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("to"))
    return F.aggregate(
        F.array_sort(spans), start,
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(acc["to"], s["first"]))).alias("n"),
            F.greatest(acc["to"], s["stop"]).alias("to")),
        lambda acc: acc["n"].cast("long"))


def _parts(items: DataFrame, broadcast_words: int) -> Iterator[list[tuple[str, str]]]:
    """Items in parts of about ``broadcast_words`` words at most, or of one longer item."""
    part, size = [], 0
    for item, text in items.toLocalIterator():
        if part and size + len(text) > 2 * broadcast_words:  # a word takes two characters at least
            yield part
            part, size = [], 0
        part.append((item, text))
        size += len(text)
    if part:
        yield part


def find_contamination(docs: DataFrame, items: DataFrame, *, text_col: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, one_in: int = 20,
                       broadcast_words: int = BROADCAST_WORDS) -> DataFrame:
    """``docs`` with n_words, n_hit, hit_spans, hit_items and contaminated.

    A word is hit if it lies in an occurrence of an item's window (the whole item, if shorter).
    A document is contaminated if at least one in ``one_in`` of its words is hit.
    """
    added = T.StructType().add("n_words", "long").add("hit_spans", T._parse_datatype_string(_SPANS))
    parts = _parts(items.select(F.col(item_id).cast("string"), F.coalesce(F.col(item_text), F.lit(""))), broadcast_words)
    part, found, earlier = next(parts, []), docs, False
    while part is not None:
        windows, following = docs.sparkSession.sparkContext.broadcast(_windows(part, window)), next(parts, None)
        found = found.withColumnRenamed("hit_spans", "spans found before") if earlier else found
        found = annotate(found, text_col, added, lambda windows=windows: _scanner(windows.value))
        if earlier:
            found = found.withColumn("hit_spans", F.concat("spans found before", "hit_spans")).drop("spans found before")
        if following is not None:  # this part's windows make room for the next
            found = materialize_stage(found, new_run_dir(docs.sparkSession, "decontamination"))
            windows.unpersist()
        part, earlier = following, True
    n_hit = _covered(F.col("hit_spans"))
    return (found.withColumn("n_hit", n_hit)
            .withColumn("hit_items", F.array_sort(F.array_distinct(F.transform("hit_spans", lambda s: s["item_id"]))))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.lit(one_in) * F.col("n_hit") >= F.col("n_words"))))


def remove_spans(found: DataFrame, text_col: str = "text") -> DataFrame:
    """Cut the hit words out of each text of ``find_contamination``'s result and keep the rest.

    A removed span takes the separators behind it along; null texts stay null.
    """
    word, rest = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
    pieces = F.regexp_extract_all(text_col, F.lit(f"({word}{rest})"), 1)
    kept = F.filter(pieces, lambda _, i: ~F.exists("hit_spans", lambda s: (s["first"] <= i) & (i < s["stop"])))
    lead = F.regexp_extract(text_col, f"^{rest}", 0)
    return found.withColumn(text_col, F.when(F.size("hit_spans") > 0, F.concat(lead, F.array_join(kept, "")))
                            .otherwise(F.col(text_col)))
