"""Quality selection by importance resampling with hashed n-gram models.

Two bag-of-n-grams models, one of good labelled documents and one of the whole corpus, give
every document a log ratio of how much more likely the target model makes its text. The ratio
is taken per n-gram and scaled to a common length, so long texts aren't judged by length.
Documents are sampled in proportion to their ratio by Gumbel top-k: the k largest sums of log
ratio and Gumbel noise are kept. k is the number of documents above the log ratio that tells
good from bad labels best, or what the caller says.

Toxic documents differ from others in a few words only, which hardly change that ratio. So they
are told by n-grams that stand out in documents labelled toxic, and are never kept.

Null and empty texts have ratio 0. Documents of equal id and text are kept or rejected alike,
as ties are. Without good or without bad labels, every document is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.text import annotate, slice_hashes
from cohortlab.llm.thresholds import VALUE_BITS, find_thresholds
from cohortlab.session import new_run_dir
from cohortlab.sources.stage import materialize_stage

BUCKETS = 1 << 16
#: Added to each bucket's count, so that what few documents have counts little.
SMOOTHING = 20.0
#: n-grams that a text is scaled to, and neutral n-grams added to each text.
LENGTH, NEUTRAL = 100.0, 10.0
#: Labelled documents used at most, chosen by hash.
LABELLED = 50_000
#: Good documents wrongly rejected weigh as much as this many bad ones wrongly kept.
KEEP_GOOD = 3.0
#: Labelled toxic documents that an n-gram must occur in to stand out, the log of how much more often
#: than by chance, and the distance from chance in standard deviations.
TOXIC_DOCS, TOXIC_RATIO, TOXIC_DEVIATIONS = 3, 1.0, 5.0

_SPACE, _WORD, _MARK = 0, 1, 2
_KIND = np.full(256, _WORD, dtype=np.uint8)
_KIND[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = _MARK
_KIND[[0x20, *range(0x09, 0x0E)]] = _SPACE
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def ngram_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all single tokens and pairs of neighbours, and the text each belongs to.

    Tokens are runs of letters and digits or of other marks. All pairs of equal tokens share a bucket.
    """
    raw = [(t or "").encode() for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8)
    kind = _KIND[data]
    starts = np.flatnonzero(np.diff(kind, prepend=_SPACE))
    ends = np.append(starts[1:], len(data))
    token = kind[starts] != _SPACE
    h = slice_hashes(_LOWER[data], starts[token], ends[token])
    offsets = np.cumsum([0, *(len(r) + 1 for r in raw)])
    text = np.searchsorted(offsets, starts[token], side="right") - 1
    pairs = np.where(h[:-1] == h[1:], np.uint64(1), h[:-1] * np.uint64(3) ^ h[1:]) * np.uint64(0xD6E8FEB86659FD93)
    inside = text[1:] == text[:-1]
    found = np.concatenate([h, pairs[inside]]) >> np.uint64(40)
    return (found % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([text, text[1:][inside]])


def count_ngrams(docs: DataFrame, text_col: str, target_col: str, once: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """n-grams by bucket in the target documents and in all; ``BUCKETS`` sums reach the driver.

    With ``once``, a bucket counts once for each document.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                buckets, text = ngram_buckets(part.column(0).to_pylist())
                if once:
                    text, buckets = np.divmod(np.unique(text * BUCKETS + buckets), BUCKETS)
                target = part.column(1).to_numpy(zero_copy_only=False)[text]
                sums += [np.bincount(buckets[target], minlength=BUCKETS), np.bincount(buckets, minlength=BUCKETS)]
        some = np.flatnonzero(sums[1])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[0, some]), pa.array(sums[1, some])],
                                         names=["bucket", "target", "every"])

    rows = (docs.select(F.col(text_col), F.col(target_col)).mapInArrow(count, "bucket long, target long, every long")
            .groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("every").alias("every")).toPandas())
    counts = np.zeros((2, BUCKETS))
    counts[:, rows["bucket"]] = rows["target"], rows["every"]
    return counts[0], counts[1]


def log_ratios(target: np.ndarray, every: np.ndarray) -> np.ndarray:
    """Log ratio of the two models by bucket; 0 throughout if there is no target text."""
    if not target.sum():
        return np.zeros(BUCKETS)
    return np.log((target + SMOOTHING) / (every * target.sum() / every.sum() + SMOOTHING))


def toxic_weights(toxic: np.ndarray, every: np.ndarray, share: float) -> np.ndarray:
    """Log ratio of the buckets that stand out in toxic documents, which are ``share`` of all; 0 for the others."""
    if not 0 < share < 1:
        return np.zeros(BUCKETS)
    ratio = np.log((toxic + share) / (every + 1) / share)
    deviations = (toxic - every * share) / np.sqrt(every * share * (1 - share) + 0.01)
    return np.where((toxic >= TOXIC_DOCS) & (ratio > TOXIC_RATIO) & (deviations > TOXIC_DEVIATIONS), ratio, 0)


def best_cut(scores: np.ndarray, good: np.ndarray) -> float:
    """The score up to which rejecting makes the fewest weighted errors on labelled rows."""
    if good.all() or not good.any():
        return -np.inf
    good_scores, bad_scores, cuts = np.sort(scores[good]), np.sort(scores[~good]), np.sort(scores)
    lost = np.searchsorted(good_scores, cuts, side="right") / len(good_scores)
    left = 1 - np.searchsorted(bad_scores, cuts, side="right") / len(bad_scores)
    best = int(np.argmin(KEEP_GOOD * lost + left))
    return float(cuts[best]) if KEEP_GOOD * lost[best] + left[best] < 1 else -np.inf


def resample(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
             keep: int | None = None, seed: int = 11) -> DataFrame:
    """Id, log_weight and kept for each document; ``labels`` has the id, the boolean ``good`` and, if known, ``toxic``."""
    spark = docs.sparkSession
    if "toxic" not in labels.columns:
        labels = labels.withColumn("toxic", F.lit(None).cast("boolean"))
    sample = (labels.where("good IS NOT NULL OR toxic IS NOT NULL").dropDuplicates([id_col])
              .orderBy(F.xxhash64(id_col), id_col).limit(LABELLED).select(id_col, "good", "toxic"))
    sample = materialize_stage(sample, new_run_dir(spark, "labelled"))
    marked = docs.select(id_col, text_col).join(F.broadcast(sample), id_col, "left")
    target, every = count_ngrams(marked.withColumn("target", F.coalesce("good", F.lit(False))), text_col, "target")
    judged = marked.where("toxic IS NOT NULL")
    share = judged.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    toxic = toxic_weights(*count_ngrams(judged, text_col, "toxic", once=True), share)
    ratios = spark.sparkContext.broadcast((log_ratios(target, every), toxic))

    def scorer() -> Callable[[list[str | None]], list]:
        def score(texts: list[str | None]) -> list:
            buckets, text = ngram_buckets(texts)
            n = np.bincount(text, minlength=len(texts))
            good, toxic = (np.bincount(text, r[buckets], minlength=len(texts)) for r in ratios.value)
            return [LENGTH * good / (n + NEUTRAL), toxic]
        return score

    scored = annotate(marked, text_col, T.StructType().add("log_weight", "double").add("toxicity", "double"), scorer,
                      [id_col, "good", "toxic"])
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    noisy = F.col("log_weight") - F.log(-F.log(uniform))
    # Larger sums come first as smaller values, in steps of 2**-36 and within +-2**22.
    value = F.round((F.lit(float(1 << 22)) - noisy) * float(1 << 36)).cast("long")
    scored = scored.withColumn("value", F.greatest(F.lit(0), F.least(F.lit((1 << VALUE_BITS) - 1), value)))
    scored = materialize_stage(scored, new_run_dir(spark, "quality"))
    known = scored.where("toxic IS NOT NULL").select("toxicity", "toxic").toPandas()
    clean = F.col("toxicity") < -best_cut(-known["toxicity"].to_numpy(), ~known["toxic"].to_numpy(dtype=bool))
    if keep is None:
        known = scored.where("good IS NOT NULL").select("log_weight", "good").toPandas()
        cut = best_cut(known["log_weight"].to_numpy(), known["good"].to_numpy(dtype=bool))
        keep = scored.where(clean & (F.col("log_weight") > cut)).count()
    items = scored.where(clean).select(F.lit(0).alias("group"), "value", F.lit(1).alias("size"))
    least = find_thresholds(items, {0: float(keep)})[0]
    return scored.select(id_col, "log_weight", (clean & (F.col("value") <= least)).alias("kept"))
