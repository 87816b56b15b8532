"""Incremental refresh of the feature table.

When new source rows arrive, only the admissions they touch can change: every feature of a stay is
computed from that admission's diagnoses, stays, labs and charts and the patient's demographics.
So a refresh recomputes the stays of the touched admissions and appends their new state: their
features, or none if they don't qualify any more. The feature table is the newest state of each
stay. Running a refresh again, or restarting after a stop, leaves the same table.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.plans.cohort import FeaturePipeline
from cohortlab.session import checkpoint, new_run_dir
from cohortlab.sources.changes import append_changes, newest_rows
from cohortlab.sources.tables import FrameTables, SourceTables

FEATURE_SCHEMA = (
    "subject_id bigint, hadm_id bigint, icustay_id bigint, gender string, age int, ethnicity string, admission_type string, "
    "insurance string, weight_kg double, gcs_first double, creatinine_baseline double, creatinine_max_7d double, "
    "creatinine_rise double, creatinine_ratio double, in_hospital_death int, aki_flag int")
#: Tables whose rows arrive with their admission.
BY_ADMISSION = ("admissions", "icustays", "diagnoses_icd", "labevents", "chartevents")
#: Months refreshed at the same time. Most are small, so their jobs leave cores idle.
AT_ONCE = 8


def refresh_features(path: str, number: int, sources: SourceTables, touched: DataFrame | None = None) -> None:
    """Recompute the stays of the ``touched`` admissions (``hadm_id``; default: all in ``sources``).

    ``sources`` must hold every row received so far for these admissions. When events arrive
    with their admission, those are the rows that just arrived.
    """
    stays = sources.icustays
    if touched is not None:
        stays = stays.join(touched.select("hadm_id"), "hadm_id", "left_semi")
    others = ("patients", "admissions", "diagnoses_icd", "labevents", "chartevents")
    # Every step starts from the stays, so the other tables need no filter of their own.
    features = FeaturePipeline(FrameTables(stays.sparkSession, {"icustays": stays} | {n: sources.table(n) for n in others})).features
    append_changes(stays.select("icustay_id").distinct().join(features, "icustay_id", "left"), path, number)


def current_features(spark: SparkSession, path: str) -> DataFrame:
    """The features of all stays that qualify now."""
    return newest_rows(spark, path, ["icustay_id"], FEATURE_SCHEMA).where("hadm_id IS NOT NULL")


def upsert_final_features(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feature table from a refresh for each calendar month of admissions.

    Events follow their admission; labs without one are left out. The source tables are written
    by month once, patients in each month of theirs, so a refresh reads its month only. No stay
    belongs to two months, so several are refreshed at once.
    """
    out, arrivals = f"{out_dir or new_run_dir(spark, 'refresh')}/features", new_run_dir(spark, "arrivals")
    tables = SourceTables(spark, source_dir)
    admitted = checkpoint(tables.admissions.select("subject_id", "hadm_id", F.date_format("admittime", "yyyyMM").cast("int").alias("month")))
    by_admission = admitted.select("hadm_id", "month")
    months_of = {"patients": admitted.select("subject_id", "month").distinct()} | dict.fromkeys(BY_ADMISSION, by_admission)
    arrived = {}
    for name, month in months_of.items():
        rows = tables.table(name).join(month, month.columns[0]).hint("rebalance", "month")
        rows.write.partitionBy("month").parquet(f"{arrivals}/{name}")
        arrived[name] = spark.read.parquet(f"{arrivals}/{name}")

    def refresh(number: int, of: int) -> None:
        rows = {n: t.where(F.col("month") == of).drop("month") for n, t in arrived.items()}
        refresh_features(out, number, FrameTables(spark, rows))

    months = [r.month for r in admitted.select("month").distinct().orderBy("month").collect()]
    with ThreadPool(AT_ONCE) as pool:
        pool.starmap(refresh, enumerate(months), chunksize=1)
    return current_features(spark, out)
