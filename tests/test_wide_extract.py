"""The wide extract from raw tables, and what is predicted and trained from such extracts."""

from threading import Barrier

import pytest
from pyspark.sql import functions as F
from cohortlab.plans import  training


def made_up_rows(spark):
    """Rows made up for the test: repeated ones, gaps, and an empty column. The target follows x."""
    rows = spark.range(90).select(
        (F.col("id") % 60).alias("icustay_id"), (F.col("id") % 60 % 7).cast("double").alias("x"),
        F.when(F.col("id") % 60 % 9 > 0, F.col("id") % 60 % 5).alias("other.number"),
        F.element_at(F.array(F.lit("a.b"), F.lit("A.B"), F.lit(None)), (F.col("id") % 60 % 3 + 1).cast("int")).alias("kind"),
        F.lit(None).cast("string").alias("empty"))
    return rows.withColumn("ill", (F.col("x") > 4).cast("int"))


def test_classifiers_are_fitted_at_the_same_time(spark, tmp_path, monkeypatch):
    both_there = Barrier(2, timeout=60)
    for name in ("fit_random_forest", "fit_logistic_regression"):
        def fit(*args, fit=getattr(training.mdl, name), **options):
            both_there.wait()
            return fit(*args, **options)
        monkeypatch.setattr(training.mdl, name, fit)
    rows = made_up_rows(spark).select(F.monotonically_increasing_id().alias("id"), "x", "kind", "ill")
    assert training.train_classifiers(rows, str(tmp_path), key="id", label="ill").scored.count() == 3 * 18


def test_cleaned_extract_trains_the_classifiers(spark, sf01):
    found = training.train_evaluate_from_csv(spark, sf01).collect()
    assert len(found) == 3 and all(0 <= r.auc <= 1 for r in found)
