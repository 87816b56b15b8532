"""Time-series steps over lab results and charted values.

Events are long-form rows ``(keys, itemid, charttime, valuenum)``.  The steps here
filter them at the scan (item and range predicates on raw columns are pushed into the
Parquet reader), align them to a cohort anchor, and reduce them per stay or admission
with one conditional aggregate per output, so the largest table is scanned once per
job however many features it yields.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.clinical import hours_since, not_flagged

# Lab item for blood creatinine (mg/dL).
CREATININE_ITEM = 50912
# Chart items holding body weight in kg (admit, daily, birth and present weight).
WEIGHT_ITEMS = (762, 763, 3723, 3580)
# Chart item for the Glasgow Coma Scale total.
GCS_TOTAL_ITEM = 198
# Chart items for the Glasgow Coma Scale parts.
GCS_EYES_ITEM = 184
GCS_VERBAL_ITEM = 723
GCS_MOTOR_ITEM = 454
# Chart items per vital sign, both charting systems.
VITAL_ITEMS: dict[str, tuple[int, ...]] = {
    "heart_rate": (211, 220045),
    "resp_rate": (618, 220210, 224690, 3603),
    "spo2": (646, 220277),
    "sbp": (51, 455),
    "temperature_f": (678, 223761),
}
HEART_RATE_ITEMS = VITAL_ITEMS["heart_rate"]

# Plausible ranges: creatinine is open (0, 30) mg/dL, weight closed [20, 400] kg.
CREATININE_RANGE = (0.0, 30.0)
WEIGHT_RANGE = (20.0, 400.0)

MEASUREMENT_COLUMNS = (
    "subject_id", "hadm_id", "icustay_id", "itemid", "charttime", "storetime", "cgid",
    "value", "valuenum", "valueuom", "warning", "error", "resultstatus", "stopped",
)


def creatinine_readings(labevents: DataFrame, item: int = CREATININE_ITEM,
                        value_range: tuple[float, float] = CREATININE_RANGE) -> DataFrame:
    """Valid creatinine results: the item, a number, strictly inside the plausible range."""
    lo, hi = value_range
    return labevents.filter(
        (F.col("itemid") == F.lit(item))
        & F.col("valuenum").isNotNull()
        & (F.col("valuenum") > F.lit(lo))
        & (F.col("valuenum") < F.lit(hi))
    )


def valid_chart_values(chartevents: DataFrame, items: Iterable[int] | None = None) -> DataFrame:
    """Charted numbers of a stay that the charting system did not flag as an error."""
    cond = F.col("icustay_id").isNotNull() & F.col("valuenum").isNotNull() & not_flagged("error")
    if items is not None:
        cond = F.col("itemid").isin(list(items)) & cond
    return chartevents.filter(cond)


def align_events(events: DataFrame, cohort: DataFrame, keys: Iterable[str],
                 anchor: str = "intime", time_col: str = "charttime",
                 offset_col: str = "h", carry: Iterable[str] = (), boundaries: bool = False) -> DataFrame:
    """Attach the cohort anchor to each event and its signed whole-hour offset.

    An inner equi-join on ``keys``; events with NULL keys never match.  Together with a
    filter on ``offset_col`` this is a keyed interval join.
    """
    keys = list(keys)
    anchors = cohort.select(*keys, anchor, *carry)
    joined = events.join(anchors, keys, "inner")
    return joined.withColumn(offset_col, hours_since(time_col, anchor, boundaries))


def in_window(offset: str | Column, lo: int, hi: int) -> Column:
    c = F.col(offset) if isinstance(offset, str) else offset
    return c.between(F.lit(lo), F.lit(hi))


def window_extremes(aligned: DataFrame, keys: Iterable[str],
                    base_window: tuple[int, int] = (-6, 48),
                    peak_window: tuple[int, int] = (0, 168),
                    value: str = "valuenum", offset: str = "h") -> DataFrame:
    """Baseline (minimum in ``base_window``) and peak (maximum in ``peak_window``) per key.

    Both are one conditional aggregate, so the readings are shuffled once; only keys with
    a value in both windows are kept.
    """
    keys = list(keys)
    v = F.col(value)
    out = aligned.groupBy(*keys).agg(
        F.min(F.when(in_window(offset, *base_window), v)).alias("creatinine_baseline"),
        F.max(F.when(in_window(offset, *peak_window), v)).alias("creatinine_max_7d"),
    )
    return out.filter(F.col("creatinine_baseline").isNotNull() & F.col("creatinine_max_7d").isNotNull())


def first_values(events: DataFrame, key: str | Iterable[str], specs: Mapping[str, Column],
                 time_col: str = "charttime", value: str = "valuenum") -> DataFrame:
    """First value per key for each named condition: earliest time, ties to the smaller value.

    ``specs`` maps an output name to a row condition.  One pass, one aggregate: the
    minimum of ``struct(time, value)`` under each condition, which Spark combines
    partially before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    any_cond = None
    for cond in specs.values():
        any_cond = cond if any_cond is None else (any_cond | cond)
    pair = F.struct(F.col(time_col).alias("t"), F.col(value).alias("v"))
    aggs = [F.min(F.when(cond, pair)).alias(name) for name, cond in specs.items()]
    grouped = events.filter(any_cond).groupBy(*keys).agg(*aggs)
    return grouped.select(*keys, *[F.col(f"{name}.v").alias(name) for name in specs])


def weight_condition(items: Iterable[int] = WEIGHT_ITEMS,
                     value_range: tuple[float, float] = WEIGHT_RANGE) -> Column:
    lo, hi = value_range
    return F.col("itemid").isin(list(items)) & F.col("valuenum").between(F.lit(lo), F.lit(hi))


def item_condition(item: int) -> Column:
    return F.col("itemid") == F.lit(item)


def first_value_per_item(chartevents: DataFrame) -> DataFrame:
    """First valid value, its time and the count of valid rows per (stay, item)."""
    valid = valid_chart_values(chartevents)
    pair = F.struct(F.col("charttime").alias("t"), F.col("valuenum").alias("v"))
    out = valid.groupBy("icustay_id", "itemid").agg(
        F.min(pair).alias("_first"), F.count(F.lit(1)).alias("n_values")
    )
    return out.select(
        "icustay_id", "itemid",
        F.col("_first.t").alias("first_charttime"),
        F.col("_first.v").alias("first_value"),
        "n_values",
    )


def dedupe_measurements(events: DataFrame, columns: Iterable[str] = MEASUREMENT_COLUMNS) -> DataFrame:
    """One row per measurement: rows equal in every column but ``row_id`` collapse.

    The copy with the smallest ``row_id`` is kept.  Aggregating on the measurement
    columns combines map-side first, so the shuffle carries each measurement about once.
    """
    cols = list(columns)
    return events.groupBy(*cols).agg(F.min("row_id").alias("row_id"))


def window_first_last(aligned: DataFrame, keys: Iterable[str],
                      windows: Mapping[str, tuple[int, int]],
                      value: str = "valuenum", time_col: str = "charttime",
                      offset: str = "h") -> DataFrame:
    """First and last value inside each named window, per key.

    first = value at the earliest time (equal times: the smaller value);
    last = value at the latest time (equal times: the larger value).
    """
    keys = list(keys)
    pair = F.struct(F.col(time_col).alias("t"), F.col(value).alias("v"))
    aggs = []
    for name, (lo, hi) in windows.items():
        inside = in_window(offset, lo, hi)
        aggs.append(F.min(F.when(inside, pair)).alias(f"_first_{name}"))
        aggs.append(F.max(F.when(inside, pair)).alias(f"_last_{name}"))
    out = aligned.groupBy(*keys).agg(*aggs)
    cols = []
    for name in windows:
        cols.append(F.col(f"_first_{name}.v").alias(f"first_{name}"))
        cols.append(F.col(f"_last_{name}.v").alias(f"last_{name}"))
    return out.select(*keys, *cols)


def window_means(aligned: DataFrame, key: str, groups: Mapping[str, Iterable[int]],
                 window: tuple[int, int] | None = None, value: str = "valuenum",
                 offset: str = "h") -> DataFrame:
    """Mean value per key of each named item group, inside ``window`` hours when given."""
    inside = in_window(offset, *window) if window is not None else F.lit(True)
    aggs = [
        F.avg(F.when(inside & F.col("itemid").isin(list(items)), F.col(value))).alias(name)
        for name, items in groups.items()
    ]
    return aligned.groupBy(key).agg(*aggs)
