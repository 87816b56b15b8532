"""Evaluation reports over held-out classifier scores (the ``model_scores`` table).

``model_scores`` holds one row per model and held-out stay: the true label, the
predicted probability of AKI and the predicted class.  The training job writes the
same layout, so these reports apply to either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import metrics
from cohortlab.sources.tables import SourceTables


def _scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).model_scores


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual against predicted class counts per model, zero cells included."""
    return metrics.confusion_matrix(_scores(spark, source_dir))


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages, per model."""
    return metrics.classification_report(_scores(spark, source_dir))


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact area under the ROC curve per model."""
    return metrics.roc_auc(_scores(spark, source_dir))


def roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC points per model, thinned to where the curve changes direction."""
    return metrics.roc_curve(_scores(spark, source_dir))


def compare_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per model with its AUC to four decimals."""
    return metrics.compare_models(_scores(spark, source_dir))


def calibration_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean predicted probability against observed AKI rate in ten score bins per model."""
    return metrics.calibration_curve(_scores(spark, source_dir), 10)


def auc_difference_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether one classifier's AUC really differs from another's on the same stays."""
    return metrics.auc_difference_test(_scores(spark, source_dir))
