"""Data-quality profiles of a wide table: shape, missingness, summaries, boxes, bins, densities.

Each profile is one or two aggregates over the table followed by an unpivot, so a
table is scanned a fixed number of times whatever its width.  Plots are produced as
the tables they would draw.  Global constants that a profile needs (a column's
minimum and maximum, say) come from one small aggregate that returns a handful of
numbers to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.operators.ranking import exact_quantiles
from cohortlab.operators.sums import sum_over_rows

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of a numeric type (booleans are not numeric)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _unpivot_structs(row_df: DataFrame, names: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turn a one-row wide aggregate into one row per name.

    ``fields`` maps output field -> pattern with ``{i}`` standing for the column index.
    """
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[F.col(pattern.format(i=i)).alias(out) for out, pattern in fields.items()],
        )
        for i, name in enumerate(names)
    ]
    return row_df.select(F.inline(F.array(*structs)))


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: 1-based ordinal, name, Spark SQL type, row and column counts."""
    fields = df.schema.fields
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    structs = [
        F.struct(
            F.lit(i + 1).cast("int").alias("ordinal"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("n_rows").alias("n_rows"),
            F.lit(len(fields)).cast("int").alias("n_columns"),
        )
        for i, f in enumerate(fields)
    ]
    return counted.select(F.inline(F.array(*structs)))


def missing_profile(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """NULL count and percentage of rows per column (an empty string is not missing)."""
    cols = list(columns) if columns is not None else df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    long = _unpivot_structs(wide, cols, {"n_missing": "_m{i}", "_n": "_n"})
    return long.select(
        "column_name", "n_missing",
        (F.try_divide(F.col("n_missing") * F.lit(100.0), F.col("_n"))).alias("pct_missing"),
    )


def sparse_column_decisions(df: DataFrame, max_pct: float = 22.0) -> DataFrame:
    """Missing percentage per column and whether it is kept (more than ``max_pct`` drops it)."""
    prof = missing_profile(df)
    return prof.select(
        "column_name", "pct_missing",
        F.coalesce(F.col("pct_missing") <= F.lit(float(max_pct)), F.lit(True)).alias("kept"),
    )


def kept_columns(df: DataFrame, max_pct: float = 22.0) -> list[str]:
    """Names of the columns that survive the sparse-column rule, in table order."""
    decisions = {r.column_name: r.kept for r in sparse_column_decisions(df, max_pct).collect()}
    return [c for c in df.columns if decisions[c]]


def missing_map(df: DataFrame, key: str, buckets: int = 20) -> DataFrame:
    """Share of NULL cells per column inside equal-width buckets of ``key``."""
    bounds = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    lo, hi = bounds.lo, bounds.hi
    if lo is None:
        bucket = F.lit(0)
    elif hi == lo:
        bucket = F.lit(0)
    else:
        raw = F.floor(F.lit(float(buckets)) * (F.col(key) - F.lit(lo)).cast("double") / F.lit(float(hi - lo)))
        bucket = F.when(F.col(key).isNotNull(), F.least(raw, F.lit(buckets - 1)))
    cols = df.columns
    grouped = df.groupBy(bucket.cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("_m")) for i, c in enumerate(cols)
    ]
    long = grouped.select("bucket", "_n", F.inline(F.array(*structs)))
    return long.select(
        "bucket", "column_name", F.col("_n").alias("n_rows"),
        (F.col("_m") / F.col("_n")).alias("missing_share"),
    )


def _long_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]
    return df.select(F.inline(F.array(*structs)))


def numeric_summary(df: DataFrame, columns: Sequence[str] | None = None,
                    approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles, max, median and NULL count per numeric column.

    Exact quartiles interpolate linearly and come from the distributed order-statistic
    step; ``approximate=True`` uses ``percentile_approx`` summaries instead.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"_n{i}"), F.avg(x).alias(f"_mean{i}"), F.stddev_samp(x).alias(f"_std{i}"),
            F.min(x).alias(f"_min{i}"), F.max(x).alias(f"_max{i}"),
            F.count_if(x.isNull()).alias(f"_miss{i}"),
        ]
        if approximate:
            aggs.append(F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"_pq{i}"))
    wide = df.agg(*aggs)
    fields = {
        "n": "_n{i}", "mean": "_mean{i}", "std": "_std{i}", "min": "_min{i}", "max": "_max{i}",
        "missing_values": "_miss{i}",
    }
    if approximate:
        fields["_pq"] = "_pq{i}"
    stats = _unpivot_structs(wide, cols, fields)
    if approximate:
        return stats.select(
            "column_name", "n", "mean", "std", "min",
            F.col("_pq")[0].alias("q25"), F.col("_pq")[1].alias("q50"), F.col("_pq")[2].alias("q75"),
            "max", "missing_values",
        )
    quart = exact_quantiles(_long_numeric(df, cols), ["column_name"], "value", QUARTILES)
    return stats.join(quart, "column_name", "left").select(
        "column_name", "n", "mean", "std", "min", "q25", "q50", "q75", "max", "missing_values"
    )


def categorical_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct count, most frequent value (ties to the smallest), its count and NULLs per text column."""
    cols = list(columns) if columns is not None else text_columns(df)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]
    long = df.select(F.inline(F.array(*structs)))
    counts = long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("_c")
    )
    per_col = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("unique_values"), F.max("_c").alias("frequency")
    )
    top = (
        counts.join(per_col.select("column_name", "frequency"), "column_name", "inner")
        .filter(F.col("_c") == F.col("frequency"))
        .groupBy("column_name")
        .agg(F.min("value").alias("most_frequent"))
    )
    missing = missing_profile(df, cols).select("column_name", F.col("n_missing").alias("missing_values"))
    return (
        missing.join(per_col, "column_name", "left")
        .join(top, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("unique_values"), F.lit(0)).cast("bigint").alias("unique_values"),
            "most_frequent", "frequency", "missing_values",
        )
    )


def describe_all(df: DataFrame) -> DataFrame:
    """One profile row per column: numeric fields for numbers, top/freq/unique for text."""
    num_cols = numeric_columns(df)
    txt_cols = text_columns(df)
    present = _unpivot_structs(
        df.agg(*[F.count(F.col(c)).alias(f"_p{i}") for i, c in enumerate(df.columns)]),
        df.columns, {"n_present": "_p{i}"},
    )
    num = numeric_summary(df, num_cols).select(
        "column_name", F.lit(None).cast("bigint").alias("n_unique"), F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("bigint").alias("freq"), "mean", "std", "min", "q25", "q50", "q75", "max",
    )
    txt = categorical_summary(df, txt_cols).select(
        "column_name",
        F.when(F.col("unique_values") > 0, F.col("unique_values")).alias("n_unique"),
        F.col("most_frequent").alias("top"), F.col("frequency").alias("freq"),
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "q25", "q50", "q75", "max")],
    )
    stats = num.unionByName(txt)
    return present.join(stats, "column_name", "left").select(
        "column_name", "n_present", "n_unique", "top", "freq", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def box_stats(df: DataFrame, series: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Box-plot numbers for each ``(variable_name, value_column, group_column)`` series.

    Quartiles interpolate linearly; whiskers are the most extreme values inside
    1.5 IQR of the quartiles; outliers are the values outside the whiskers.
    """
    parts = []
    for name, value_col, group_col in series:
        parts.append(
            df.select(
                F.lit(name).alias("variable"),
                F.col(group_col).cast("string").alias("group_value"),
                F.col(value_col).cast("double").alias("value"),
            ).filter(F.col("group_value").isNotNull() & F.col("value").isNotNull())
        )
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    keys = ["variable", "group_value"]
    quart = exact_quantiles(long, keys, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = quart.select(
        *keys, "q1", "median", "q3",
        (F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    v = F.col("value")
    return long.join(fences, keys, "inner").groupBy(*keys, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("n_outliers"),
    ).select(*keys, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def _bin_expr(col: str, lo: float | None, hi: float | None, bins: int) -> Column:
    if lo is None or hi == lo:
        return F.when(F.col(col).isNotNull(), F.lit(0))
    raw = F.floor(F.lit(float(bins)) * (F.col(col) - F.lit(float(lo))) / F.lit(float(hi - lo)))
    # least() skips NULLs, so keep a missing value missing explicitly.
    return F.when(F.col(col).isNotNull(), F.least(raw, F.lit(bins - 1)).cast("int"))


def pairwise_bins(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """2-D histogram counts for every ordered pair (x before y) of ``columns``."""
    cols = list(columns)
    bounds = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                    *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    binned = df.select(
        *[_bin_expr(c, bounds[f"lo{i}"], bounds[f"hi{i}"], bins).alias(f"b{i}") for i, c in enumerate(cols)]
    )
    pairs = []
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            pairs.append(F.struct(
                F.lit(cols[i]).alias("x_column"), F.lit(cols[j]).alias("y_column"),
                F.col(f"b{i}").alias("x_bin"), F.col(f"b{j}").alias("y_bin"),
            ))
    long = binned.select(F.inline(F.array(*pairs)))
    long = long.filter(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
    return long.groupBy("x_column", "y_column", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))


def density_curve(df: DataFrame, columns: Sequence[str], points: int = 100) -> DataFrame:
    """Gaussian kernel density per column on ``points`` grid points (Scott bandwidth).

    h = sample std * n^(-1/5); grid from min - 3h to max + 3h.  Each task adds its values'
    kernels to the grids, so one row per grid point and task leaves it.
    """
    cols = list(columns)
    stats = df.agg(*[
        agg for i, c in enumerate(cols) for agg in (
            F.count(c).alias(f"n{i}"), F.stddev_samp(c).alias(f"s{i}"),
            F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"),
        )
    ]).first()
    params = []
    for i, c in enumerate(cols):
        n, s = stats[f"n{i}"], stats[f"s{i}"]
        if n is None or n < 2 or s is None or s == 0:
            continue
        h = s * n ** (-0.2)
        start = stats[f"lo{i}"] - 3 * h
        step = (stats[f"hi{i}"] + 3 * h - start) / (points - 1)
        params.append((c, n, h, start, step))
    spark = df.sparkSession
    if not params:
        return spark.createDataFrame([], "column_name string, point_index int, x double, density double")
    grids = [start + step * np.arange(points) for *_, start, step in params]

    def kernels(rows: np.ndarray) -> np.ndarray:
        sums = np.empty((len(params), points))
        for i, ((_, _, h, *_), grid) in enumerate(zip(params, grids, strict=True)):
            values, times = np.unique(rows[~np.isnan(rows[:, i]), i], return_counts=True)
            sums[i] = np.exp(-(((grid[:, None] - values) / h) ** 2) / 2) @ times
        return sums

    sums = sum_over_rows(df, [c for c, *_ in params], kernels)[None]
    return spark.createDataFrame(
        [(c, i, float(grid[i]), float(of[i] / (n * h * math.sqrt(2 * math.pi))))
         for (c, n, h, *_), grid, of in zip(params, grids, sums, strict=True) for i in range(points)],
        "column_name string, point_index int, x double, density double")
