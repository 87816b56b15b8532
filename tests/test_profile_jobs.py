"""Profiling jobs against their reference SQL, plus hand-computed cases."""

import math

import pytest

from cohortlab.operators import profile as prof
from cohortlab.operators.ranking import exact_quantiles, rank_within


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    row = prof.numeric_summary(df).first()
    assert (row.q25, row.q50, row.q75) == (1.75, 2.5, 3.25)
    assert math.isclose(row.std, 1.290994, rel_tol=1e-6)
    assert row.missing_values == 1


def test_box_whiskers_and_outliers(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4, 100)], "g string, v double")
    row = prof.box_stats(df, [("v", "v", "g")]).first()
    assert (row.q1, row.median, row.q3) == (2.0, 3.0, 4.0)
    assert (row.whisker_low, row.whisker_high, row.n_outliers) == (1.0, 4.0, 1)


def test_mode_ignores_null_and_breaks_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    row = prof.categorical_summary(df).first()
    assert (row.most_frequent, row.frequency, row.unique_values, row.missing_values) == ("a", 2, 2, 1)


def test_sparse_rule_is_strict(spark):
    rows = [(None if i < 22 else 1.0, None if i < 23 else 1.0) for i in range(100)]
    df = spark.createDataFrame(rows, "a double, b double")
    kept = {r.column_name: r.kept for r in prof.sparse_column_decisions(df, 22.0).collect()}
    assert kept == {"a": True, "b": False}


def test_rank_within_is_exact_under_repartitioning(spark):
    df = spark.range(0, 1000).selectExpr("id", "id % 3 AS g").repartition(7)
    ranked = rank_within(df, ["g"], ["id"], buckets=5).collect()
    for r in ranked:
        assert r["rank"] == r.id // 3


def test_exact_quantiles_with_heavy_ties(spark):
    import numpy as np

    values = [1.0] * 50 + [2.0] * 3 + [7.5] * 40 + [9.0]
    df = spark.createDataFrame([("k", v) for v in values], "g string, v double").repartition(5)
    row = exact_quantiles(df, ["g"], "v", {"a": 0.1, "b": 0.5, "c": 0.9}, buckets=3).first()
    for name, p in (("a", 0.1), ("b", 0.5), ("c", 0.9)):
        assert math.isclose(row[name], float(np.quantile(values, p)), rel_tol=1e-12)


def test_exact_quantiles_of_skewed_groups(spark):
    import numpy as np

    rng = np.random.default_rng(4)
    groups = {"wide": np.exp(rng.normal(scale=12, size=501)), None: rng.integers(0, 9, 400) / 10, "one": np.array([-3.0])}
    rows = [(g, float(v)) for g, of in groups.items() for v in of] + [("none", None)]
    probs = {"least": 0.0, "third": 1 / 3, "half": 0.5, "most": 1.0}
    found = {r.g: r for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", probs, buckets=16).collect()}
    assert set(found) == set(groups)
    for g, of in groups.items():
        assert np.allclose([found[g][n] for n in probs], np.quantile(of, list(probs.values())), rtol=1e-12)
