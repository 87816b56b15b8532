"""Preparation and model steps: reference SQL, hand-computed cases, brute force in NumPy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cohortlab.operators import neighbors
from cohortlab.operators import prepare as prep
from cohortlab.operators.neighbors import approximate_nearest_neighbors, nearest_neighbors
from cohortlab.plans import training as jobs
from cohortlab.plans import training_sql as sql
from cohortlab.plans.cohort import feature_table
from tests.oracle import check_against_sql

SQL_CASES = [
    ("one_hot_encode", jobs.one_hot_encode, sql.ONE_HOT_INDICATORS_SQL),
    ("standardize_features", jobs.standardize_features, sql.STANDARDIZED_FEATURES_SQL),
    ("balanced_class_weights", jobs.balanced_class_weights, sql.CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("name,job,reference", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_reference_sql(spark, sf01, name, job, reference):
    check_against_sql(job(spark, sf01), reference, sf01)


def test_one_hot_hand_case(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "c")], "id long, c string")
    out = {(r.id, r.level): r.indicator for r in prep.one_hot_long(df, "id", ["c"]).collect()}
    assert [out[(i, "b")] for i in (1, 2, 3, 4)] == [1, 0, 0, 0]
    assert [out[(i, "c")] for i in (1, 2, 3, 4)] == [0, 0, 0, 1]
    assert not any(level == "a" for _, level in out)


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    rows = prep.apply_standardizer(df, prep.fit_standardizer(df, ["x", "y"])).collect()
    assert [round(r.x, 6) for r in rows] == [-1.224745, 0.0, 1.224745]
    assert [r.y for r in rows] == [0.0, 0.0, 0.0]


def test_split_quotas_match_published_counts():
    quota = prep.split_quotas({0: 614, 1: 208}, math.ceil(0.3 * 822))
    assert quota == {0: 430, 1: 145}


def test_split_is_exact_and_independent_of_partitioning(spark):
    rows = [(i, 1 if i % 4 == 0 else 0) for i in range(1, 203)]
    df = spark.createDataFrame(rows, "id long, y int")
    a = {r.id: r.split for r in prep.stratified_split(df.repartition(3), "id", "y", 0.2, 7).collect()}
    b = {r.id: r.split for r in prep.stratified_split(df.repartition(11), "id", "y", 0.2, 7).collect()}
    assert a == b
    test = [i for i, s in a.items() if s == "test"]
    assert len(test) == math.ceil(0.2 * 202)
    n_pos_train = sum(1 for i, s in a.items() if s == "train" and i % 4 == 0)
    n_pos = sum(1 for i, _ in rows if i % 4 == 0)
    assert n_pos_train == prep.split_quotas({1: n_pos, 0: len(rows) - n_pos}, len(test))[1]


def test_class_weights_hand_case(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "y int")
    w = {r.y: round(r.weight, 6) for r in prep.balanced_class_weights(df, "y").collect()}
    assert w == {0: 0.666667, 1: 2.0}


def test_knn_impute_hand_case(spark):
    rows = [(1, 0.0, 10.0), (2, 1.0, 20.0), (3, 9.0, 90.0), (4, 2.0, None), (5, None, None)]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    out = {r.id: (r.x, r.y) for r in prep.knn_impute(df, "id", ["x", "y"], k=2).collect()}
    assert out[4] == (2.0, 15.0)
    assert out[5] == (pytest.approx(3.0), pytest.approx(40.0))
    assert out[1] == (0.0, 10.0)


def _nan_euclid(a, b):
    both = ~np.isnan(a) & ~np.isnan(b)
    s = both.sum()
    if s == 0:
        return np.inf
    d = 0.0
    for j in range(len(a)):
        if both[j]:
            d += (a[j] - b[j]) * (a[j] - b[j])
    return math.sqrt((len(a) / s) * d)


def test_knn_impute_equals_brute_force(spark, sf01):
    encoded, cols, _ = jobs.encode(feature_table(spark, sf01))
    pdf = encoded.toPandas().sort_values("icustay_id").reset_index(drop=True)
    got = {r.icustay_id: r for r in prep.knn_impute(encoded, "icustay_id", cols, ["weight_kg", "gcs_first"], k=5).collect()}
    x = pdf[cols].to_numpy(dtype=float)
    ids = pdf.icustay_id.to_numpy()
    for c in ("weight_kg", "gcs_first"):
        j = cols.index(c)
        for i in np.where(np.isnan(x[:, j]))[0]:
            cand = [(_nan_euclid(x[i], x[m]), ids[m], x[m, j]) for m in range(len(ids)) if not np.isnan(x[m, j])]
            cand = sorted(d for d in cand if np.isfinite(d[0]))[:5]
            expected = np.mean([v for _, _, v in cand]) if cand else np.nanmean(x[:, j])
            assert getattr(got[ids[i]], c) == pytest.approx(expected, rel=1e-9)


def test_neighbor_search_blocks_agree(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(300, 4)).round(1)
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)], "id long, a double, b double, c double, d double")
    small = nearest_neighbors(df, df, "id", ["a", "b", "c", "d"], 3, exclude_self=True, block_rows=40)
    got = {}
    for r in small.collect():
        got.setdefault(r.query_id, []).append((r.rank, r.cand_id))
    for i in range(0, 300, 37):
        d = np.sqrt(((pts - pts[i]) ** 2).sum(axis=1))
        d[i] = np.inf
        order = sorted(range(300), key=lambda m: (d[m], m))[:3]
        assert [c for _, c in sorted(got[i])] == order


def _points(spark, n, seed):
    """Rows around a bent sheet, a third of them copies of one row, some without a value."""
    rng = np.random.default_rng(seed)
    u, v = rng.normal(size=(2, n))
    x = np.stack([u, v, u * v, u - v, np.sin(u)], axis=1) + 0.05 * rng.normal(size=(n, 5))
    x[: n // 3] = x[0]
    x[n // 2:: 7, 4] = np.nan
    cols = [f"x{j}" for j in range(5)]
    rows = [(i, *(None if np.isnan(a) else float(a) for a in r)) for i, r in enumerate(x)]
    return x, spark.createDataFrame(rows, "id long, " + ", ".join(f"{c} double" for c in cols)), cols


def _true_neighbours(x, i, k):
    near = sorted((_nan_euclid(x[i], x[m]), m) for m in range(len(x)) if m != i)
    return [m for _, m in near[:k]]


def test_block_bounds_rule_out_most_pairs(spark):
    x, df, cols = _points(spark, 540, 1)
    compared = spark.sparkContext.accumulator(0)
    found = {}
    for r in nearest_neighbors(df, df, "id", cols, 5, exclude_self=True, compared=compared).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.cand_id)
    assert all(found[i] == _true_neighbours(x, i, 5) for i in range(0, 540, 11))
    assert len(found) == 540 and compared.value < 540 * 540 / 2


def test_copies_of_a_query_do_not_grow_with_the_table(spark):
    rows = spark.range(100_000).select("id", F.array(F.rand(1), F.rand(2)).alias("x"), F.array(F.lit(True)).alias("valid"))
    _, bounds = neighbors._fit_blocks(rows, 2, 1)
    assert len(bounds.block) <= 2 * neighbors.MAX_BLOCKS <= 256  # halving may overshoot
    assert bounds.rows.sum() == 100_000


def test_tasks_share_small_files_of_many_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "TASK_ROWS", 100)
    x, flags = F.array(F.rand(1), F.rand(2)).alias("x"), F.array(F.lit(True))
    rows = spark.range(0, 1000, numPartitions=1).select("id", x, flags.alias("valid"), flags.alias("want"))
    _, bounds = neighbors._fit_blocks(rows, 2, 1)
    assert neighbors._with_blocks(rows, 1000, bounds, 5).rdd.getNumPartitions() == 11


def test_copies_of_queries_are_handed_on_in_parts():
    part = pd.DataFrame({"id": range(50), "x": [np.zeros(4)] * 50, "want": [np.ones(1, bool)] * 50})
    parts = list(neighbors.copies_for_blocks(part, np.ones((50, 30), bool), np.arange(30), cells=400))
    assert max(map(len, parts)) == 100
    assert len(pd.concat(parts).drop_duplicates(["id", "grp"])) == 1500


def test_rough_distances_lose_no_neighbour():
    rng = np.random.default_rng(5)
    x = rng.integers(0, 4, size=(400, 6)).astype(float)  # many equal distances
    x[:, 0] += 1e9  # large next to the differences
    x[rng.random(x.shape) < 0.2] = np.nan
    rows = pd.DataFrame({"id": rng.permutation(400), "x": list(x), "valid": [np.ones(1, bool)] * 400, "want": [np.ones(1, bool)] * 400})
    found = neighbors._nearest_of_part(rows, rows, 5, True)
    for i in range(0, 400, 23):
        near = sorted((_nan_euclid(x[i], x[m]), rows.id[m]) for m in range(400) if m != i)[:5]
        assert found.loc[found.query_id == rows.id[i], "cand_id"].to_list() == [m for _, m in near]


def test_search_without_candidates_or_queries(spark):
    _, df, cols = _points(spark, 30, 2)
    none = df.where("id < 0")
    assert nearest_neighbors(df, none, "id", cols, 3).count() == 0
    assert nearest_neighbors(none, df, "id", cols, 3).count() == 0


def test_hashed_search_finds_neighbours_in_buckets_that_keep_their_size(spark):
    pairs = []
    for n in (1000, 4000):
        x, df, cols = _points(spark, n, n)
        compared = spark.sparkContext.accumulator(0)
        queries = df.where("id % 20 = 0")
        near = approximate_nearest_neighbors(queries, df, "id", cols, cols[:4], 6, bucket_rows=100, compared=compared)
        found = {(r.query_id, r.cand_id) for r in near.collect()}
        true = {(i, m) for i in range(n // 3 + 20 - n // 3 % 20, n, 200) for m in _true_neighbours(x, i, 5)}
        assert len(true & found) >= 0.9 * len(true)
        pairs.append(compared.value)
    assert pairs[1] < 8 * pairs[0]  # sixteen times as many if each query met the same share of all rows


def test_smote_laws(spark):
    rows = [(i, 0, float(i), float(i % 7)) for i in range(40)] + [(100 + i, 1, 50.0 + i, 3.0 * i) for i in range(6)]
    df = spark.createDataFrame(rows, "id long, y int, a double, b double")
    out = prep.smote(df, "id", "y", ["a", "b"], k=5, seed=1).toPandas()
    syn = out[out.kind == "synthetic"]
    assert len(syn) == 34 and (syn.y == 1).all()
    assert len(out[out.kind == "original"]) == 46
    minority = {r[0]: np.array(r[2:]) for r in rows if r[1] == 1}
    for _, r in syn.iterrows():
        x = minority[r.id]
        v = np.array([r.a, r.b])
        ok = any(
            np.allclose(v, x + t * (y - x), atol=1e-9)
            for y in (minority[k] for k in minority if k != r.id)
            for t in [np.dot(v - x, y - x) / max(np.dot(y - x, y - x), 1e-12)] if 0 <= t < 1
        )
        assert ok


def test_smote_needs_two_minority_rows(spark):
    df = spark.createDataFrame([(1, 0, 1.0), (2, 0, 2.0), (3, 1, 3.0)], "id long, y int, a double")
    with pytest.raises(prep.TooFewMinorityRows):
        prep.smote(df, "id", "y", ["a"])


def test_knn_classifier_equals_brute_force(spark, sf01):
    fm = jobs.FeatureModels(spark, sf01)
    train, test = fm.held_out()
    cols = list(prep.NUMERIC_FEATURES)
    tr, te = train.toPandas(), test.toPandas()
    got = {r.icustay_id: r.score for r in jobs.knn_classifier(spark, sf01).collect()}
    xt = tr[cols].to_numpy(float)
    for _, row in te.iterrows():
        d = np.sqrt(((xt - row[cols].to_numpy(float)) ** 2).sum(axis=1))
        order = sorted(range(len(tr)), key=lambda m: (d[m], tr.icustay_id.iloc[m]))[:5]
        assert got[row.icustay_id] == pytest.approx(tr.aki_flag.iloc[order].mean())


def test_logistic_regression_matches_newton(spark, sf01):
    fm = jobs.FeatureModels(spark, sf01)
    train, _ = fm.held_out()
    cols = list(prep.NUMERIC_FEATURES)
    coef = {r.term: r.coefficient for r in jobs.logistic_regression_classifier(spark, sf01).collect()}
    pdf = train.toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf[cols].to_numpy(float)])
    y = pdf.aki_flag.to_numpy(float)
    n1 = y.sum()
    w = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * (len(y) - n1)))
    beta = np.zeros(x.shape[1])
    pen = np.eye(x.shape[1])
    pen[0, 0] = 0
    for _ in range(100):
        mu = 1 / (1 + np.exp(-x @ beta))
        grad = x.T @ (w * (mu - y)) + pen @ beta
        hess = x.T @ (x * (w * mu * (1 - mu))[:, None]) + pen
        beta -= np.linalg.solve(hess, grad)
    expected = dict(zip(["intercept"] + cols, beta))
    for k, v in expected.items():
        assert coef[k] == pytest.approx(v, abs=1e-4)


def test_approximate_imputation_fills_every_gap(spark, sf01):
    exact = {r.icustay_id: r for r in jobs.knn_impute(spark, sf01).collect()}
    approx = {r.icustay_id: r for r in jobs.knn_impute_approx(spark, sf01).collect()}
    raw = {r.icustay_id: r for r in feature_table(spark, sf01).select("icustay_id", "weight_kg", "gcs_first").collect()}
    assert set(approx) == set(raw)
    same = total = 0
    for k, r in raw.items():
        for c in ("weight_kg", "gcs_first"):
            assert getattr(approx[k], c) is not None
            if getattr(r, c) is not None:
                assert getattr(approx[k], c) == getattr(r, c)
            else:
                total += 1
                same += getattr(approx[k], c) == pytest.approx(getattr(exact[k], c))
    assert total == 0 or same / total >= 0.8


def test_forest_importances_form_a_distribution(spark, sf01):
    rows = jobs.forest_feature_importance(spark, sf01).collect()
    assert [r.feature for r in rows] == list(prep.NUMERIC_FEATURES)
    assert all(r.importance >= 0 for r in rows)
    assert sum(r.importance for r in rows) == pytest.approx(1.0)


def test_grouped_search_with_a_hot_group_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    pts = rng.normal(size=(260, 3)).round(2)
    groups = ["hot" if i < 200 else f"g{i % 6}" for i in range(260)]
    rows = [(i, groups[i], *map(float, p)) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "id long, grp string, a double, b double, c double")
    nn = nearest_neighbors(df, df, "id", ["a", "b", "c"], 2, exclude_self=True, block_rows=30, group_col="grp")
    got = {}
    for r in nn.collect():
        got.setdefault(r.query_id, []).append((r.rank, r.cand_id))
    for i in range(0, 260, 13):
        mates = [m for m in range(260) if groups[m] == groups[i] and m != i]
        d = {m: math.sqrt(((pts[m] - pts[i]) ** 2).sum()) for m in mates}
        expected = sorted(mates, key=lambda m: (d[m], m))[:2]
        assert [c for _, c in sorted(got.get(i, []))] == expected


def test_imputation_can_be_limited_to_training_donors(spark):
    rows = [(1, 0.0, 10.0), (2, 1.0, 20.0), (3, 9.0, 90.0), (4, 2.0, None)]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    donors = spark.createDataFrame([(3,), (4,)], "id long")
    out = {r.id: r.y for r in prep.knn_impute(df, "id", ["x", "y"], k=2, donor_keys=donors).collect()}
    assert out[4] == 90.0


def test_smote_rejects_a_single_class_and_single_rows(spark):
    for labels in ([1, 1, 1], [0, 1]):
        rows = spark.createDataFrame([(i, y, float(i)) for i, y in enumerate(labels)], "icustay_id long, aki_flag int, x double")
        with pytest.raises(prep.TooFewMinorityRows):
            prep.smote(rows, "icustay_id", "aki_flag", ["x"])


def test_levels_that_cannot_be_column_names(spark):
    rows = [(i, e, i % 2) for i, e in enumerate(["A", "ST. LUCIAN", "WHITE", "White", "tick`ed"])]
    df = spark.createDataFrame(rows, "icustay_id long, ethnicity string, aki_flag int")
    levels = prep.fit_one_hot(df, ["ethnicity"])
    encoded = prep.apply_one_hot(df, levels)
    names = prep.one_hot_names(levels)
    assert len({n.lower() for n in names}) == 4 and names[1] == "ethnicity_WHITE"
    sums = encoded.select(*[F.sum(F.col(n)) for n in names]).first()
    assert list(sums) == [1, 1, 1, 1]


def test_a_forest_does_not_depend_on_shuffle_partitions(spark, sf01):
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            found.append(sorted(map(tuple, jobs.random_forest_classifier(spark, sf01).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]
