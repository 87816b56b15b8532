"""Forests of shallow trees over many rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import shallow_forest
from cohortlab.operators.shallow_forest import BINS, best_splits, fit_shallow_forest


def test_best_split_is_the_purest():
    counts = np.zeros((3, 2, BINS, 2), dtype=np.int64)
    counts[0, 0, [3, 9]] = [[4, 2], [2, 4]]  # the first candidate mixes the classes
    counts[0, 1, [5, 7]] = [[6, 0], [0, 6]]  # the second parts them
    counts[1, :, 2] = [3, 1]  # nothing to part
    candidate, cut, left, right = best_splits(counts, np.array([1.0, 3.0]))
    assert (candidate[0], cut[0], left[0], right[0]) == (1, 5, 0, 1)
    assert cut[1] == cut[2] == BINS - 1 and left[1] == pytest.approx(0.5)


def test_forest_learns_from_all_rows_in_bounded_counts(spark, monkeypatch):
    """The classes differ by two columns together; sizes of blocks and tasks don't depend on the rows."""
    monkeypatch.setattr(shallow_forest, "BLOCK", 700)
    monkeypatch.setattr(shallow_forest, "TASK_ROWS", 2000)
    draw = [((F.col("id") * k) % 1009 / 1009).alias(name) for name, k in (("a", 389), ("b", 631), ("noise", 877))]
    rows = spark.range(6000).select("id", *draw).withColumn("y", ((F.col("a") > 0.5) & (F.col("b") > 0.3)).cast("int"))

    def scores(partitions):
        forest = fit_shallow_forest(rows.repartition(partitions), ["a", "b", "noise"], "y", ["id"], trees=20, depth=5)
        return forest.score(rows, ["id"]).join(rows, "id").orderBy("id").toPandas()

    got = scores(3)
    assert len(got) == 6000 and got.score.between(0, 1).all()
    assert ((got.score > 0.5) == (got.y == 1)).mean() > 0.95
    assert scores(5).equals(got)
