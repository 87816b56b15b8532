"""Audit of the source tables: rows that the feature jobs' joins and time windows would lose or misplace."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.cohort import ADMISSION_KEYS
from cohortlab.session import new_run_dir
from cohortlab.sources.stage import materialize_stage
from cohortlab.sources.tables import SourceTables

#: Checks of a row's time, each with the check that a row must have passed before.
TIME_CHECKS = {"stay_time": "stay_admission", "lab_time": "lab_admission", "chart_time": "chart_stay"}


def _spans(parents: DataFrame, keys: Iterable[str], begin: str, end: str) -> DataFrame:
    """One row per key with its time span, the widest one where a key repeats."""
    return parents.groupBy(*keys).agg(F.min(begin).alias("begins"), F.max(end).alias("ends"), F.lit(True).alias("found"))


def _failures(rows: DataFrame, row_id: str, parents: DataFrame, keys: Iterable[str], orphan: str,
              outside: str | None = None, times: tuple[str, str] = ("charttime", "charttime")) -> DataFrame:
    """Rows without a parent, then those that begin before or end after theirs."""
    failed = F.when(F.col("found").isNull(), orphan)
    if outside:
        failed = failed.when((F.col(times[0]) < F.col("begins")) | (F.col(times[1]) > F.col("ends")), outside)
    joined = rows.join(parents, list(keys), "left")
    return joined.select(failed.alias("check_name"), F.col(row_id).alias("row_id")).where("check_name IS NOT NULL")


def failing_rows(t: SourceTables) -> DataFrame:
    """``check_name`` and id of every failing row; each event table is joined to its parents once."""
    patients = t.patients.select("subject_id").distinct().withColumn("found", F.lit(True))
    admissions = _spans(t.admissions, ADMISSION_KEYS, "admittime", "dischtime")
    stay_keys = (*ADMISSION_KEYS, "icustay_id")
    stays = _spans(t.icustays, stay_keys, "intime", "outtime")
    parts = [
        _failures(t.admissions, "hadm_id", patients, ["subject_id"], "admission_patient"),
        _failures(t.icustays, "icustay_id", admissions, ADMISSION_KEYS, "stay_admission", "stay_time", ("intime", "outtime")),
        _failures(t.diagnoses_icd, "row_id", admissions, ADMISSION_KEYS, "diagnosis_admission"),
        _failures(t.labevents.where("hadm_id IS NOT NULL"), "row_id", admissions, ADMISSION_KEYS, "lab_admission", "lab_time"),
        t.chartevents.where("icustay_id IS NULL").select(F.lit("chart_stay_id").alias("check_name"), "row_id"),
        _failures(t.chartevents.where("icustay_id IS NOT NULL"), "row_id", stays, stay_keys, "chart_stay", "chart_time"),
    ]
    return reduce(DataFrame.unionByName, parts)


def audit_source_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows tested and rows that fail, for nine checks of keys and times.

    The failing rows' ids are written under ``failing_rows``. Repeated rows count each time, a
    time equal to its limit passes and so does a missing time. Empty tables give zeros.
    """
    out = (out_dir or new_run_dir(spark, "audit")).rstrip("/")
    t = SourceTables(spark, source_dir)
    failing = materialize_stage(failing_rows(t), f"{out}/failing_rows")
    failed = {r["check_name"]: r["count"] for r in failing.groupBy("check_name").count().collect()}
    charts = t.chartevents.agg(F.count("*").alias("all"), F.count("icustay_id").alias("of_stay")).first()
    tested = {
        "admission_patient": t.admissions.count(),
        "stay_admission": t.icustays.count(),
        "diagnosis_admission": t.diagnoses_icd.count(),
        "lab_admission": t.labevents.where("hadm_id IS NOT NULL").count(),
        "chart_stay_id": charts["all"],
        "chart_stay": charts["of_stay"],
    }
    tested |= {check: tested[before] - failed.get(before, 0) for check, before in TIME_CHECKS.items()}
    return spark.createDataFrame([(check, n, failed.get(check, 0)) for check, n in tested.items()],
                                 "check_name string, n_rows bigint, n_failed bigint")
