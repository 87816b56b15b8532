"""Evaluation reports against reference SQL and hand-computed cases."""

import math

import pytest
from cohortlab.plans import evaluation as jobs
from cohortlab.plans import evaluation_sql as sql
from tests.oracle import check_against_sql

CASES = [
    ("confusion_matrix", jobs.confusion_matrix, sql.CONFUSION_MATRIX_SQL),
    ("classification_report", jobs.classification_report, sql.CLASSIFICATION_REPORT_SQL),
    ("roc_auc", jobs.roc_auc, sql.ROC_AUC_SQL),
    ("roc_curve", jobs.roc_curve, sql.ROC_CURVE_SQL),
    ("compare_models", jobs.compare_models, sql.MODEL_COMPARISON_SQL),
    ("calibration_curve", jobs.calibration_curve, sql.CALIBRATION_CURVE_SQL),
    ("auc_difference_test", jobs.auc_difference_test, sql.AUC_DIFFERENCE_SQL),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, sf01, name, job, reference):
    check_against_sql(job(spark, sf01), reference, sf01)


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, reference):
    check_against_sql(job(spark, odd_dir), reference, odd_dir)


def _scored(spark, rows):
    return spark.createDataFrame(rows, "model string, label int, score double, prediction int")


def test_roc_curve_ends_at_one_one(spark, sf01):
    pts = jobs.roc_curve(spark, sf01).toPandas()
    for _, g in pts.groupby("model"):
        g = g.sort_values("point_index")
        assert (g.fpr.iloc[0], g.tpr.iloc[0]) == (0.0, 0.0)
        assert (g.fpr.iloc[-1], g.tpr.iloc[-1]) == (1.0, 1.0)
        assert list(g.point_index) == list(range(len(g)))
