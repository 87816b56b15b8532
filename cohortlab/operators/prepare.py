"""Training-set preparation: encoding, imputation, scaling, splitting and oversampling.

Fitted state is small metadata (category levels, column means and deviations, class
counts) computed by one aggregate and returned to the driver; applying it is a single
projection.  Neighbour steps use :func:`cohortlab.operators.neighbors.nearest_neighbors`
and randomness is hashed from row keys (:mod:`cohortlab.functions.hashing`), so every
result is the same under any partitioning or task retry.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.hashing import hash_order, hash_uniform
from cohortlab.operators.neighbors import approximate_nearest_neighbors, nearest_neighbors
from cohortlab.operators.ranking import rank_within

CATEGORICAL_FEATURES = ("gender", "ethnicity", "admission_type", "insurance")
NUMERIC_FEATURES = (
    "age", "weight_kg", "gcs_first", "creatinine_baseline", "creatinine_max_7d",
    "creatinine_rise", "creatinine_ratio",
)
ID_COLUMNS = ("subject_id", "hadm_id", "icustay_id")
NON_FEATURES = ID_COLUMNS + ("in_hospital_death",)


# ---------------------------------------------------------------- one-hot encoding

def category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-NULL levels per column, long form ``(source_column, level)``."""
    structs = [F.struct(F.lit(c).alias("source_column"), F.col(c).cast("string").alias("level")) for c in columns]
    return df.select(F.inline(F.array(*structs))).filter(F.col("level").isNotNull()).distinct()


def fit_one_hot(df: DataFrame, columns: Sequence[str], drop_first: bool = True) -> dict[str, list[str]]:
    """Sorted levels per column (binary string order), without the first when ``drop_first``."""
    rows = category_levels(df, columns).collect()
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        levels[r.source_column].append(r.level)
    return {c: sorted(v, key=lambda s: s.encode("utf-8"))[1 if drop_first else 0:] for c, v in levels.items()}


def one_hot_names(levels: dict[str, list[str]]) -> list[str]:
    """``<column>_<level>``, or the level's number if that can't serve as a column name.

    Dots and backticks have a meaning in column names, and names that differ only by case clash.
    """
    names: list[str] = []
    for column, values in levels.items():
        for number, level in enumerate(values, 1):
            name = f"{column}_{level}"
            taken = {n.lower() for n in names}
            names.append(f"{column}_level {number}" if set(name) & set(".`") or name.lower() in taken else name)
    return names


def apply_one_hot(df: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """Replace each encoded column by 0/1 indicator columns ``<column>_<level>``.

    Indicators follow the untouched columns; NULL and unseen levels encode as all zeros.
    """
    keep = [F.col(c) for c in df.columns if c not in levels]
    pairs = [(c, lvl) for c, lv in levels.items() for lvl in lv]
    ind = [
        F.coalesce(F.col(c) == F.lit(lvl), F.lit(False)).cast("int").alias(name)
        for (c, lvl), name in zip(pairs, one_hot_names(levels), strict=True)
    ]
    return df.select(*keep, *ind)


def one_hot_long(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Indicators in long form: one row per (key, source column, kept level), no driver step."""
    levels = category_levels(df, columns)
    first = levels.groupBy("source_column").agg(F.min("level").alias("_first"))
    kept = levels.join(first, "source_column").filter(F.col("level") != F.col("_first")).drop("_first")
    structs = [F.struct(F.lit(c).alias("source_column"), F.col(c).cast("string").alias("value")) for c in columns]
    values = df.select(key, F.inline(F.array(*structs)))
    out = values.join(kept, "source_column", "inner")
    return out.select(
        key, "source_column", "level",
        F.concat(F.col("source_column"), F.lit("_"), F.col("level")).alias("feature_name"),
        F.coalesce(F.col("value") == F.col("level"), F.lit(False)).cast("int").alias("indicator"),
    )


# ---------------------------------------------------------------- scaling

def fit_standardizer(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column over its non-NULL values."""
    row = df.agg(*[agg for i, c in enumerate(columns) for agg in (
        F.avg(F.col(c).cast("double")).alias(f"m{i}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}"),
    )]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def apply_standardizer(df: DataFrame, stats: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """z = (x - mean) / sd, 0 when sd is 0; NULL stays NULL."""
    cols = []
    for c in df.columns:
        if c not in stats:
            cols.append(F.col(c))
            continue
        m, s = stats[c]
        x = F.col(c).cast("double")
        if m is None:
            z = F.lit(None).cast("double")
        elif not s:
            z = F.when(x.isNotNull(), F.lit(0.0))
        else:
            z = (x - F.lit(m)) / F.lit(s)
        cols.append(z.alias(c))
    return df.select(*cols)


# ---------------------------------------------------------------- split and weights

def split_quotas(counts: dict, n_test: int) -> dict:
    """Training rows per class: floor shares of ``n - n_test``, leftovers by largest remainder."""
    n = sum(counts.values())
    n_train = n - n_test
    exact = {k: n_train * v / n for k, v in counts.items()}
    quota = {k: math.floor(x) for k, x in exact.items()}
    left = n_train - sum(quota.values())
    for k in sorted(counts, key=lambda k: (-(exact[k] - quota[k]), str(k)))[:left]:
        quota[k] += 1
    return quota


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train'/'test') with exact per-class quotas.

    The test set has ceil(test_size * n) rows.  Within a class, rows are ordered by a
    seeded hash of the key and the first quota rows train, so membership depends only
    on the seed and the keys, never on partitioning.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    n_test = math.ceil(round(test_size * n, 9))
    quota = split_quotas(counts, n_test)
    ranked = rank_within(
        df.withColumn("_split_order", hash_order(seed, "split", key)), [label], ["_split_order", key], "_split_rank"
    )
    q = None
    for cls, v in quota.items():
        cond = F.col(label) == F.lit(cls)
        q = F.when(cond, F.lit(v)) if q is None else q.when(cond, F.lit(v))
    split = F.when(F.col("_split_rank") < q, F.lit("train")).otherwise(F.lit("test"))
    return ranked.withColumn("split", split).drop("_split_order", "_split_rank")


def balanced_class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: count and weight n / (classes * n_class); totals from the tiny class table."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    everything = Window.partitionBy()
    n = F.sum("n_class").over(everything)
    c = F.count(F.lit(1)).over(everything)
    return counts.select(label, "n_class", (n / (c * F.col("n_class"))).alias("weight"))


def with_class_weights(df: DataFrame, label: str, weight_col: str) -> DataFrame:
    """Add each row's class weight as one of a few literals, without a join on the label."""
    weight = F.lit(None).cast("double")
    for r in balanced_class_weights(df, label).collect():
        weight = F.when(F.col(label) == F.lit(r[label]), F.lit(r["weight"])).otherwise(weight)
    return df.withColumn(weight_col, weight)


# ---------------------------------------------------------------- KNN imputation

class NoDonors(ValueError):
    """A column to impute has no observed value at all."""


def knn_impute(df: DataFrame, key: str, feature_cols: Sequence[str], impute_cols: Sequence[str] | None = None,
               k: int = 5, block_rows: int = 16384, hash_cols: Sequence[str] | None = None,
               donor_keys: DataFrame | None = None) -> DataFrame:
    """Fill missing cells with the mean of the ``k`` nearest donors that have the cell.

    Donors are chosen per missing column among rows where that column is present,
    using the NaN-aware distance over all ``feature_cols`` (original values only).
    A cell with no donor at a defined distance takes the column mean.  Present values
    are unchanged; all columns of ``df`` are kept.  With ``hash_cols`` (complete columns
    on comparable scales) donors are searched among rows sharing a random-projection
    bucket, with the exact search for queries that find fewer than ``k`` donors there.
    ``donor_keys`` (one column named ``key``) limits donors and fallback means to those rows.
    """
    feats = list(feature_cols)
    targets = list(impute_cols) if impute_cols is not None else feats
    donors_df = df if donor_keys is None else df.join(donor_keys.select(key).distinct(), key, "left_semi")
    means = donors_df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(targets)]).first()
    for i, c in enumerate(targets):
        if means[f"m{i}"] is None:
            raise NoDonors(f"column {c} has no observed value to impute from")
    flagged = df.select(
        key, *feats, *[c for c in (hash_cols or []) if c not in feats],
        *[F.col(c).isNull().alias(f"_want{i}") for i, c in enumerate(targets)],
        *[F.col(c).isNotNull().alias(f"_valid{i}") for i, c in enumerate(targets)],
    )
    any_missing = None
    for i in range(len(targets)):
        any_missing = F.col(f"_want{i}") if any_missing is None else (any_missing | F.col(f"_want{i}"))
    queries = flagged.filter(any_missing)
    candidates = flagged if donor_keys is None else flagged.join(donor_keys.select(key).distinct(), key, "left_semi")
    wants = [f"_want{i}" for i in range(len(targets))]
    valids = [f"_valid{i}" for i in range(len(targets))]
    if hash_cols:
        nn = approximate_nearest_neighbors(queries, candidates, key, feats, list(hash_cols), k, wants, valids,
                                           block_rows=block_rows)
    else:
        nn = nearest_neighbors(queries, candidates, key, feats, k, want_cols=wants, valid_cols=valids,
                               block_rows=block_rows)
    donor_values = df.select(
        F.col(key).cast("bigint").alias("cand_id"),
        F.array(*[F.col(c).cast("double") for c in targets]).alias("_vals"),
    )
    filled = nn.join(donor_values, "cand_id", "inner").groupBy("query_id").agg(
        *[F.avg(F.when(F.col("target") == i, F.col("_vals")[i])).alias(f"_fill{i}") for i in range(len(targets))]
    )
    out = df.join(filled.withColumnRenamed("query_id", "_qid"), F.col(key) == F.col("_qid"), "left")
    cols = []
    for c in df.columns:
        if c in targets:
            i = targets.index(c)
            cols.append(F.coalesce(F.col(c).cast("double"), F.col(f"_fill{i}"), F.lit(means[f"m{i}"])).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


# ---------------------------------------------------------------- SMOTE

class TooFewMinorityRows(ValueError):
    """SMOTE needs at least two minority rows."""


def smote(train: DataFrame, key: str, label: str, feature_cols: Sequence[str], k: int = 5,
          seed: int = 42, block_rows: int = 16384, draw_col: str | None = None) -> DataFrame:
    """Append synthetic minority rows until the classes are balanced.

    Adds ``n_major - n_minor`` rows (``kind = 'synthetic'``).  Each has a minority
    parent x, a neighbour y drawn from its ``min(k, n_minor - 1)`` nearest other
    minority rows, and features ``x + u * (y - x)`` with one hashed ``u`` in [0, 1).
    Parents are spread evenly: every minority row parents ``n_syn // n_minor`` rows and
    the first ``n_syn % n_minor`` in hashed order one more.  Output keeps ``key``,
    ``label``, ``feature_cols`` and adds ``kind``; a synthetic row carries its parent's key.
    With ``draw_col``, rows also carry their draw number (-1 for originals), which with
    the key identifies every row.
    """
    feats = list(feature_cols)
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    extra_cols = [F.lit(-1).alias(draw_col)] if draw_col else []
    originals = train.select(
        F.lit("original").alias("kind"), key, label, *extra_cols, *[F.col(c).cast("double").alias(c) for c in feats]
    )
    if not counts:
        return originals
    if len(counts) < 2:
        raise TooFewMinorityRows("the training rows have one class only; SMOTE needs at least 2 rows of another")
    minority = min(counts, key=lambda c: (counts[c], str(c)))
    majority = max(counts, key=lambda c: (counts[c], str(c)))
    n_min, n_syn = counts[minority], counts[majority] - counts[minority]
    if n_min < 2:
        raise TooFewMinorityRows(f"class {minority!r} has {n_min} row(s); SMOTE needs at least 2")
    if n_syn == 0:
        return originals
    k_eff = min(k, n_min - 1)
    minor = train.filter(F.col(label) == F.lit(minority)).select(key, *feats)
    nn = nearest_neighbors(minor, minor, key, feats, k_eff, exclude_self=True, block_rows=block_rows)
    base, extra = divmod(n_syn, n_min)
    parents = rank_within(
        minor.withColumn("_o", hash_order(seed, "smote-parent", key)), [], ["_o", key], "_prank"
    )
    copies = F.lit(base) + F.when(F.col("_prank") < F.lit(extra), 1).otherwise(0)
    draws = parents.filter(copies > 0).select(
        F.col(key).cast("bigint").alias("_parent"), F.explode(F.sequence(F.lit(0), copies - 1)).alias("_draw"),
        *[F.col(c).cast("double").alias(f"_x{j}") for j, c in enumerate(feats)],
    )
    draws = draws.withColumn(
        "rank", (F.floor(hash_uniform(seed, "smote-neighbour", "_parent", "_draw") * F.lit(k_eff)) + 1).cast("int")
    ).withColumn("_u", hash_uniform(seed, "smote-gap", "_parent", "_draw"))
    picks = nn.select(F.col("query_id").alias("_parent"), "rank", "cand_id")
    neighbours = minor.select(
        F.col(key).cast("bigint").alias("cand_id"), *[F.col(c).cast("double").alias(f"_y{j}") for j, c in enumerate(feats)]
    )
    syn = draws.join(picks, ["_parent", "rank"], "inner").join(neighbours, "cand_id", "inner")
    syn_extra = [F.col("_draw").alias(draw_col)] if draw_col else []
    synthetic = syn.select(
        F.lit("synthetic").alias("kind"), F.col("_parent").alias(key), F.lit(minority).alias(label), *syn_extra,
        *[(F.col(f"_x{j}") + F.col("_u") * (F.col(f"_y{j}") - F.col(f"_x{j}"))).alias(c) for j, c in enumerate(feats)],
    )
    return originals.unionByName(synthetic.select(*originals.columns))
