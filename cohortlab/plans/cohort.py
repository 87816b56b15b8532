"""Cohort and feature-table jobs over the raw clinical tables.

Each public job takes ``(spark, source_dir)`` — the folder holding the source tables —
and returns a DataFrame.  Jobs that keep stage tables write them under a fresh run
folder of the session's work area (see :mod:`cohortlab.session`) unless ``out_dir``
is given.

The chain is: diagnoses + stays -> cohort (first ICU stay of DKA admissions without a
stage-5 CKD code) -> creatinine labels per admission and demographics + first vitals
per stay -> the model-ready feature table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.operators.cohort import (
    CKD5_CODES,
    DKA_CODES,
    build_cohort,
    coded_admissions,
    filter_min_stay,
)
from cohortlab.operators.features import (
    FEATURE_COLUMNS,
    demographics_vitals,
    final_features,
    lab_features,
)
from cohortlab.session import new_run_dir
from cohortlab.sources.stage import materialize_stage
from cohortlab.sources.tables import SourceTables


class FeaturePipeline:
    """Lazy plans of the cohort and feature stages over one set of source tables."""

    def __init__(self, tables: SourceTables):
        self.tables = tables

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> FeaturePipeline:
        return cls(SourceTables(spark, source_dir))

    @cached_property
    def cohort(self) -> DataFrame:
        return build_cohort(self.tables.diagnoses_icd, self.tables.icustays, DKA_CODES, CKD5_CODES)

    @cached_property
    def labs(self) -> DataFrame:
        return lab_features(self.tables.labevents, self.cohort)

    @cached_property
    def demo(self) -> DataFrame:
        t = self.tables
        return demographics_vitals(t.patients, t.admissions, t.chartevents, self.cohort)

    @cached_property
    def features(self) -> DataFrame:
        return final_features(self.demo, self.labs)


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return (out_dir or new_run_dir(spark, job)).rstrip("/")


def build_dka_cohort(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """First ICU stay of each DKA admission without a stage-5 CKD code.

    Writes the stage table ``final_population`` ordered by subject and ICU admit time.
    """
    p = FeaturePipeline.from_dir(spark, source_dir)
    return materialize_stage(p.cohort, f"{_out(spark, 'cohort', out_dir)}/final_population",
                             ["subject_id", "intime"])


def creatinine_aki_labels(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Creatinine baseline, 7-day peak, rise, ratio and AKI flag per cohort admission.

    Writes the stage table ``lab_features`` ordered by subject.
    """
    p = FeaturePipeline.from_dir(spark, source_dir)
    return materialize_stage(p.labs, f"{_out(spark, 'labs', out_dir)}/lab_features", ["subject_id"])


def demographics_first_vitals(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Adult demographics per cohort stay with first plausible weight and first GCS total.

    Writes the stage table ``demographics_vitals`` ordered by subject.
    """
    p = FeaturePipeline.from_dir(spark, source_dir)
    return materialize_stage(p.demo, f"{_out(spark, 'demographics', out_dir)}/demographics_vitals",
                             ["subject_id"])


def final_feature_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model-ready feature table, built stage by stage from the six raw tables.

    Each stage is written and read back before the next one uses it
    (``final_population`` -> ``lab_features`` and ``demographics_vitals`` ->
    ``final_features``), so a failure late in the job restarts from stage files.
    """
    out = _out(spark, "features", out_dir)
    t = SourceTables(spark, source_dir)
    p = FeaturePipeline(t)
    cohort = materialize_stage(p.cohort, f"{out}/final_population", ["subject_id", "intime"])
    labs = materialize_stage(lab_features(t.labevents, cohort), f"{out}/lab_features", ["subject_id"])
    demo = materialize_stage(
        demographics_vitals(t.patients, t.admissions, t.chartevents, cohort),
        f"{out}/demographics_vitals", ["subject_id"],
    )
    return materialize_stage(final_features(demo, labs), f"{out}/final_features", ["subject_id"])


def feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table as one lazy plan (no stage files), for reports built on it."""
    return FeaturePipeline.from_dir(spark, source_dir).features


def aki_labels_all_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creatinine labels for every admission with ICU stays, without cohort selection.

    Each reading pairs with every stay of its admission and the windows of all those
    stays are pooled per admission.
    """
    t = SourceTables(spark, source_dir)
    stays = t.icustays.select("subject_id", "hadm_id", "icustay_id", "intime")
    return lab_features(t.labevents, stays)


def cohort_min_stay_24h(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort stays lasting at least 24 whole hours; the first stay is chosen before the filter."""
    return filter_min_stay(FeaturePipeline.from_dir(spark, source_dir).cohort, 24)


def summarize_features(features: DataFrame) -> DataFrame:
    """Size, positives, AKI rate (%), mean age and mean baseline creatinine."""
    return features.agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.sum("aki_flag").cast("bigint").alias("aki_positive"),
        F.round(F.avg("aki_flag") * F.lit(100.0), 1).alias("aki_rate_pct"),
        F.round(F.avg("age"), 1).alias("avg_age"),
        F.round(F.avg("creatinine_baseline"), 2).alias("avg_baseline_creatinine"),
    )


def cohort_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation summary of the feature table."""
    return summarize_features(feature_table(spark, source_dir))


def cohort_attrition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts after each selection step, from coded admissions to the feature table."""
    p = FeaturePipeline.from_dir(spark, source_dir)
    dx = p.tables.diagnoses_icd
    dka = coded_admissions(dx, DKA_CODES)
    steps = [
        ("dka_admissions", dka),
        ("without_ckd5", dka.join(coded_admissions(dx, CKD5_CODES), ["subject_id", "hadm_id"], "left_anti")),
        ("first_icu_stay", p.cohort),
        ("with_creatinine_windows", p.labs),
        ("adult_demographics", p.demo),
        ("final_features", p.features),
    ]
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(i).cast("int").alias("step_order"), F.lit(name).alias("step"), "n_rows"
        )
        for i, (name, df) in enumerate(steps, start=1)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Count and percentage of each class; the total comes from the tiny per-class table."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(label, "n", (F.col("n") * F.lit(100.0) / total).alias("pct"))


def class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and share of each AKI class in the feature table."""
    return class_counts(feature_table(spark, source_dir), "aki_flag")


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """First ``n`` rows in ``order`` (a per-partition top-n, then a merge of n rows each)."""
    return df.orderBy(*order).limit(n)


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """First five feature rows by subject, then stay."""
    return preview(feature_table(spark, source_dir), ["subject_id", "icustay_id"], 5).select(*FEATURE_COLUMNS)


# Categorical columns of the feature table used for subgroup reports.
SUBGROUP_COLUMNS = ("gender", "ethnicity", "admission_type", "insurance")


def subgroup_rates(features: DataFrame, columns=SUBGROUP_COLUMNS, label: str = "aki_flag") -> DataFrame:
    """Rows, positives and positive rate per (column, level); a NULL level is its own group."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns]
    long = features.select(label, F.inline(F.array(*structs)))
    return long.groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(label).cast("bigint").alias("n_aki"),
        F.avg(F.col(label).cast("double")).alias("aki_rate"),
    )


def aki_rate_by_subgroup(spark: SparkSession, source_dir: str) -> DataFrame:
    """AKI rate with counts by gender, ethnicity, admission type and insurance."""
    return subgroup_rates(feature_table(spark, source_dir))
