import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import nearest as module
from cohortlab.llm.nearest import nearest
from cohortlab.llm.queries import nearest_vectors


def brute(vectors, queries, k):
    """Query -> [(id, cosine)], nearest first, ties to smaller ids."""
    ids = sorted(i for i, v in vectors.items() if v and all(x is not None and np.isfinite(x) for x in v) and any(v))
    found = {}
    for q in (q for q in queries if q in ids):
        a, scores = np.array(vectors[q], dtype=float), []
        for i in ids:
            b = np.array(vectors[i], dtype=float)
            if i != q and len(a) == len(b):
                scores.append((-round(float((a * b).sum() / np.sqrt((a * a).sum() * (b * b).sum())), 12), i))
        found[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return found


def collected(result):
    found = {}
    for r in sorted(result.collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
        assert r.rank == len(found[r.query_id])
    return found


def test_a_table_has_the_recall_of_brute_force(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/embeddings.parquet").collect()
    want = brute({r.vec_id: r.embedding for r in rows}, [r.vec_id for r in rows if r.vec_id % 50 == 0], 5)
    got = collected(nearest_vectors(spark, sf01))
    assert set(got) == set(want)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.99 * sum(map(len, want.values()))


@pytest.mark.parametrize("block", [4, 8192])
def test_copies_ties_and_odd_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(module, "QUERY_BLOCK", block)
    monkeypatch.setattr(module, "CANDIDATE_BLOCK", block)
    rng = np.random.default_rng(3)
    vectors = {i: [1.0, 2.0, 3.0] for i in range(40)}
    vectors |= {40 + i: rng.standard_normal(3).tolist() for i in range(30)}
    vectors |= {80: None, 81: [], 82: [0.0, 0.0, 0.0], 83: [1.0, None, 2.0], 84: [float("nan"), 1.0, 1.0],
                85: [float("inf"), 1.0, 1.0], 86: [2.0, 4.0, 6.0], 87: [1.0, 2.0], 88: [1e200, 2e200, 3e200], 89: [-0.0, 1.0, 0.0]}
    df = spark.createDataFrame([(i, v, 0.5) for i, v in vectors.items()], "vec_id long, embedding array<double>, score double")
    got = collected(nearest(df.union(df.limit(3)), F.col("vec_id") % 4 == 0, 5))
    vectors[88] = [1.0, 2.0, 3.0]  # the same direction without overflow
    want = brute(vectors, range(0, 90, 4), 5)
    assert {q: [s for _, s in n] for q, n in got.items()} == {q: [s for _, s in n] for q, n in want.items()}
    assert got[0] == want[0] and got[20] == want[20]


def test_an_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest(df, F.lit(True), 5).count() == 0
