"""Thresholds that meet a budget without sorting: nested histograms of a hash or score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values have 60 bits; each level splits the boundary bucket of the one before by 12 more.
VALUE_BITS = 60
_SHIFTS = (48, 36, 24, 12, 0)


def find_thresholds(items: DataFrame, budgets: dict[int, float]) -> dict[int, int]:
    """For each group, the value up to which the sizes sum to the nearest of its budget.

    ``items(group, value, size)`` has values from 0 to 2**60 - 1. Sizes are summed by group and
    bucket of values, and only the bucket in which a group's sum passes its budget is split
    further, down to single values. Rows of equal value are taken or left together. A group
    whose budget is 0 or less gets -1, one whose budget covers all its rows gets the largest value.

    One row for each group passes through the driver at each level.
    """
    cuts = dict.fromkeys(budgets, (1 << VALUE_BITS) - 1) | {g: -1 for g, left in budgets.items() if left <= 0}
    spark = items.sparkSession
    bounds = [(g, 0, float(left)) for g, left in budgets.items() if left > 0]
    for above, shift in zip((VALUE_BITS, *_SHIFTS), _SHIFTS, strict=False):
        if not bounds:
            break
        opened = F.broadcast(spark.createDataFrame(bounds, "group int, parent long, left double"))
        sums = (items.withColumn("parent", F.shiftright("value", above)).join(opened, ["group", "parent"])
                .groupBy("group", "left", F.shiftright("value", shift).alias("bucket")).agg(F.sum("size").alias("size")))
        order = Window.partitionBy("group").orderBy("bucket")
        upto = F.sum("size").over(order)
        passed = (sums.withColumn("rest", F.col("left") - upto).where("rest < 0")
                  .groupBy("group").agg(F.min(F.struct("bucket", "size", "rest")).alias("at")))
        found = passed.select("group", "at.*").collect()
        bounds = [(r.group, r.bucket, r.rest + r.size) for r in found]
        if shift == 0:
            # The value itself is taken if that comes nearer to the budget than leaving it out.
            cuts |= {r.group: r.bucket if -r.rest <= r.rest + r.size else r.bucket - 1 for r in found}
    return cuts
