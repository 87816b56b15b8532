"""Running totals, ranks and exact quantiles without gathering a group into one task.

A window ``partitionBy(g).orderBy(v)`` sends every row of a group to one task, and a
group here can be a whole column of a large table or one of two classes.  Instead:

1. range-partition the rows on ``(group, order)`` into buckets of bounded size;
2. freeze the bucket ids with a reliable checkpoint (so a recomputed task sees the
   same ranges), sum each bucket per group (a small table) and turn those sums into
   offsets with a window over the small table;
3. run the window inside each bucket only, and add the offset.

Exact quantiles need no order at all: a histogram tells which bin holds a wanted position,
and the next pass divides only that bin.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.session import checkpoint

#: Number of a row's range.
RANGE = "_rt_bucket"


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return int(buckets)
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def in_ranges(df: DataFrame, part_cols: Iterable[str], order_cols: Iterable[str | Column], buckets: int | None = None) -> DataFrame:
    """Write the rows in ranges of ``(part_cols, order_cols)``, numbered in that order in the column ``RANGE``."""
    ranged = df.repartitionByRange(_bucket_count(df, buckets), *[F.col(c) for c in part_cols], *order_cols)
    return checkpoint(ranged.withColumn(RANGE, F.spark_partition_id()))


def totals_in_ranges(ranged: DataFrame, part_cols: Iterable[str], order_cols: Iterable[str | Column],
                     values: Mapping[str, str | Column]) -> DataFrame:
    """Running sums, as ``running_totals`` adds them, over rows that ``in_ranges`` has placed."""
    part_cols, names = list(part_cols), list(values)
    ranged = ranged.select(
        "*", *[(F.col(v) if isinstance(v, str) else v).alias(f"_rt_v{i}") for i, v in enumerate(values.values())]
    )
    totals = ranged.groupBy(RANGE, *part_cols).agg(
        *[F.sum(f"_rt_v{i}").alias(f"_rt_t{i}") for i in range(len(names))]
    )
    before = Window.partitionBy(*part_cols).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        RANGE, *part_cols,
        *[F.coalesce(F.sum(f"_rt_t{i}").over(before), F.lit(0)).alias(f"_rt_o{i}") for i in range(len(names))],
    )
    inside = Window.partitionBy(RANGE, *part_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = ranged.join(offsets, [RANGE, *part_cols], "inner")
    out = out.select(
        "*", *[(F.col(f"_rt_o{i}") + F.sum(f"_rt_v{i}").over(inside)).alias(name) for i, name in enumerate(names)]
    )
    return out.drop(RANGE, *[f"_rt_{k}{i}" for i in range(len(names)) for k in ("v", "o")])


def running_totals(df: DataFrame, part_cols: Iterable[str], order_cols: Iterable[str | Column],
                   values: Mapping[str, str | Column], buckets: int | None = None) -> DataFrame:
    """Add one inclusive running sum per ``values`` entry (output name -> summed expression).

    Sums run within ``part_cols`` in ``order_cols``, which must order the rows of a part
    uniquely for the result to be exact.
    """
    part_cols, order_cols = list(part_cols), list(order_cols)
    return totals_in_ranges(in_ranges(df, part_cols, order_cols, buckets), part_cols, order_cols, values)


def rank_within(df: DataFrame, part_cols: Iterable[str], order_cols: Iterable[str | Column],
                out_col: str = "rank", buckets: int | None = None) -> DataFrame:
    """0-based row number within ``part_cols`` in ``order_cols`` (which must be unique)."""
    out = running_totals(df, part_cols, order_cols, {"_rk_cum": F.lit(1).cast("bigint")}, buckets)
    return out.withColumn(out_col, F.col("_rk_cum") - F.lit(1)).drop("_rk_cum")


def exact_quantiles(long_df: DataFrame, group_cols: Iterable[str], value: str,
                    probs: Mapping[str, float], buckets: int = 1024) -> DataFrame:
    """Quantiles by linear interpolation at position ``p * (n - 1)`` per group.

    Returns ``group_cols`` plus one column per name in ``probs``, for groups with at
    least one non-NULL value.  Equal to ``percentile`` / numpy's default method.  Every pass
    counts the rows in each bin of the ranges that still hold a wanted position, until
    these hold one value each: two or three passes as a rule, whose shuffles carry
    counts only.  Groups are few (columns, or levels of a text column) and values finite.
    """
    spark, keys = long_df.sparkSession, list(group_cols)
    rows = long_df.select(*keys, F.col(value).cast("double").alias("_v")).where("_v IS NOT NULL")
    measures = [F.count("*").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")]
    groups = rows.groupBy(*keys).agg(*measures).collect()
    if any(not math.isfinite(r["_hi"] - r["_lo"]) for r in groups):
        raise ValueError(f"{value} holds values that are not finite")

    # Range that holds each wanted position of a group, and the number of rows below the range.
    places = {(g, at): (r["_lo"], r["_hi"], 0) for g, r in enumerate(groups) for p in probs.values()
              for at in _around(p * (r["_n"] - 1))}
    ranges = T.StructType([*rows.select(*keys).schema, *(T.StructField(n, T.DoubleType()) for n in ("_lo", "_hi")),
                           T.StructField("_g", T.IntegerType())])
    while open_ := {(g, lo, hi) for (g, _), (lo, hi, _) in places.items() if lo < hi}:
        wanted = spark.createDataFrame([(*(groups[g][k] for k in keys), lo, hi, g) for g, lo, hi in open_], ranges).alias("r")
        same = [F.col(f"d.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
        inside = rows.alias("d").join(F.broadcast(wanted), reduce(and_, same, F.col("_v").between(F.col("_lo"), F.col("_hi"))))
        share = (F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
        counted = inside.groupBy("_g", F.col("_lo").alias("_from"), F.least(F.floor(share * buckets), F.lit(buckets - 1)).alias("_bin")).agg(*measures)
        histograms: dict[tuple, list] = {}
        for r in sorted(counted.collect(), key=lambda r: r["_bin"]):
            histograms.setdefault((r["_g"], r["_from"]), []).append(r)
        for (g, at), (lo, hi, below) in places.items():
            if lo < hi:
                for r in histograms[g, lo]:
                    if at < below + r["_n"]:
                        places[g, at] = (r["_lo"], r["_hi"], below)
                        break
                    below += r["_n"]

    def quantile(g: int, p: float) -> float:
        position = p * (groups[g]["_n"] - 1)
        low, high = (places[g, at][0] for at in _around(position))
        return low + (high - low) * (position - math.floor(position))

    found = [(*(r[k] for k in keys), *(quantile(g, p) for p in probs.values())) for g, r in enumerate(groups)]
    return spark.createDataFrame(found, T.StructType([*ranges[:len(keys)], *(T.StructField(n, T.DoubleType()) for n in probs)]))


def _around(position: float) -> tuple[int, int]:
    return math.floor(position), math.ceil(position)
