"""Mixing sources to target weights by hash thresholds.

Each source gets a share of the whole budget by its weight, up to ``most_repeats`` times its
own size; what exceeds that is shared out among the others. A source's documents are taken as
often as its target covers it wholly, and once more if the hash of their id is under the
source's threshold, found from sums over nested buckets of hashes without sorting.

Documents are taken whole, so a source misses its target by half a document at most. Documents
of equal id hash alike and are taken alike. Null or empty texts have size 0; null is a source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.thresholds import find_thresholds
from cohortlab.session import new_run_dir
from cohortlab.sources.stage import materialize_stage

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3
#: Sources up to this number are broadcast; more are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def share_budget(sizes: list[int], weights: list[float], budget: float, most_repeats: int = MOST_REPEATS) -> list[float]:
    """Share ``budget`` by weight with at most ``most_repeats`` times its size for each source."""
    targets, left, opened = [0.0] * len(sizes), float(budget), list(range(len(sizes)))
    while opened:
        total = sum(weights[i] for i in opened)
        full = [i for i in opened if left * weights[i] / total >= most_repeats * sizes[i]]
        for i in full or opened:
            targets[i] = float(most_repeats * sizes[i]) if full else left * weights[i] / total
        if not full:
            break
        left -= sum(targets[i] for i in full)
        opened = [i for i in opened if i not in set(full)]
    return targets


def mix_sources(docs: DataFrame, weigh: Callable[[list[str | None]], list[float]], *, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", most_repeats: int = MOST_REPEATS,
                seed: int = 7) -> DataFrame:
    """Id, source, size in words, source_size, target, and taken, the words that the mix takes.

    ``weigh`` gets the sources by code point, null last, and returns their weights. The budget
    is the size of all documents. One row for each source passes through the driver.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    value = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 4)
    sized = docs.select(F.col(id_col), F.col(source_col).alias("source"), size.alias("size"), value.alias("value"))
    sized = materialize_stage(sized, new_run_dir(spark, "mix"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.asc_nulls_last("source")).collect()
    sizes = [r["size"] for r in totals]
    targets = share_budget(sizes, weigh([r["source"] for r in totals]), sum(sizes), most_repeats)
    whole = [min(most_repeats, int(t // n)) if n else 0 for t, n in zip(targets, sizes, strict=True)]
    plan = spark.createDataFrame(
        [(i, r["source"], n, t, w) for i, (r, n, t, w) in enumerate(zip(totals, sizes, targets, whole, strict=True))],
        "group int, source string, source_size long, target double, whole int")
    few = F.broadcast if len(totals) <= BROADCAST_SOURCES else lambda df: df
    items = sized.join(few(plan.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    cuts = find_thresholds(items.select("group", "value", "size"),
                           {i: t - w * n if w < most_repeats else 0.0
                            for i, (t, w, n) in enumerate(zip(targets, whole, sizes, strict=True))})
    cut = few(spark.createDataFrame(list(cuts.items()), "group int, cut long"))
    times = F.col("whole") + (F.col("value") <= F.col("cut")).cast("int")
    return items.join(cut, "group").select(
        id_col, "source", "size", "source_size", "target", times.alias("times"), (F.col("size") * times).alias("taken"))
