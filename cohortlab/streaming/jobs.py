"""Structured Streaming jobs over arriving lab results and charted values.

Each job reads a source table as a file stream (files in arrival order), keeps its
progress in a checkpoint folder and appends through ``foreachBatch``: either each
measurement once, or the new state of each key, of which readers take the newest
(:mod:`cohortlab.sources.changes`).  A stop and restart at any point neither loses nor
repeats rows.

Late rows are accepted however late: the stateful steps run without a watermark, so
their state grows with the number of keys (stays, admissions, stay-hours).  A
deployment that can bound lateness should add ``withWatermark`` on ``charttime`` to let
Spark drop finished state.

``run_*`` functions take the stream's input path and file-name filter explicitly, so
tests can feed files one at a time; the ``(spark, source_dir)`` jobs stream the source
table of that folder, one file or a folder of part files, to completion and return the
resulting table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.clinical import not_flagged
from cohortlab.operators.cohort import ADMISSION_KEYS
from cohortlab.operators.events import (
    HEART_RATE_ITEMS,
    MEASUREMENT_COLUMNS,
    WEIGHT_ITEMS,
    align_events,
    creatinine_readings,
    in_window,
    weight_condition,
)
from cohortlab.operators.features import LAB_FEATURE_COLUMNS, label_creatinine
from cohortlab.plans.cohort import FeaturePipeline
from cohortlab.session import checkpoint, new_run_dir
from cohortlab.sources.changes import append_changes, newest_rows
from cohortlab.sources.tables import SCHEMAS, read_table, table_path


def stream_source(spark: SparkSession, folder: str, name: str, file_filter: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of table ``name`` with its declared schema, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """A pattern that matches just the table, which a file stream accepts for a file and a folder alike.

    Fails like a batch read if the table is missing or lacks declared columns.
    """
    read_table(spark, source_dir, name)
    path = table_path(source_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    q.awaitTermination()
    return q


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return (out_dir or new_run_dir(spark, job)).rstrip("/")


# ---------------------------------------------------------------- first weight

FIRST_WEIGHT_SCHEMA = "icustay_id bigint, first_charttime timestamp_ntz, weight_kg double"


def run_first_weight(spark: SparkSession, folder: str, file_filter: str | None, out: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each stay's first plausible weight (earliest time, ties to the smaller value)."""
    events = stream_source(spark, folder, "chartevents", file_filter, max_files_per_trigger)
    cand = events.filter(
        F.col("icustay_id").isNotNull() & weight_condition(WEIGHT_ITEMS) & not_flagged("error")
    )
    firsts = cand.groupBy("icustay_id").agg(
        F.min(F.struct(F.col("charttime").alias("t"), F.col("valuenum").alias("v"))).alias("_first")
    )
    target = f"{out}/first_weight"

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("icustay_id", F.col("_first.t").alias("first_charttime"), F.col("_first.v").alias("weight_kg"))
        append_changes(rows, target, batch_id)

    _run(firsts.writeStream.outputMode("update").foreachBatch(sink), f"{out}/_checkpoint")
    return newest_rows(spark, target, ["icustay_id"], FIRST_WEIGHT_SCHEMA)


def stream_first_weight(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """First plausible charted weight per ICU stay, kept current as charted values stream in."""
    return run_first_weight(spark, table_stream_path(spark, source_dir, "chartevents"), None, _out(spark, "stream-weight", out_dir))


# ---------------------------------------------------------------- hourly heart rate

HOURLY_HR_SCHEMA = (
    "icustay_id bigint, window_start timestamp_ntz, n_values bigint, mean_hr double, min_hr double, max_hr double"
)


def run_hourly_heart_rate(spark: SparkSession, folder: str, file_filter: str | None, out: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Heart-rate count, mean, min and max per stay and clock hour; late rows update their hour."""
    events = stream_source(spark, folder, "chartevents", file_filter, max_files_per_trigger)
    values = events.filter(
        F.col("itemid").isin(list(HEART_RATE_ITEMS)) & F.col("icustay_id").isNotNull()
        & F.col("valuenum").isNotNull() & not_flagged("error")
    )
    distinct = values.dropDuplicates(list(MEASUREMENT_COLUMNS))
    hourly = distinct.groupBy("icustay_id", F.window("charttime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_values"), F.avg("valuenum").alias("mean_hr"),
        F.min("valuenum").alias("min_hr"), F.max("valuenum").alias("max_hr"),
    )
    target = f"{out}/hourly_heart_rate"

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "icustay_id", F.col("w.start").alias("window_start"), "n_values", "mean_hr", "min_hr", "max_hr"
        )
        append_changes(rows, target, batch_id)

    _run(hourly.writeStream.outputMode("update").foreachBatch(sink), f"{out}/_checkpoint")
    return newest_rows(spark, target, ["icustay_id", "window_start"], HOURLY_HR_SCHEMA)


def stream_hourly_heart_rate(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly heart-rate statistics per ICU stay from the charted stream."""
    return run_hourly_heart_rate(spark, table_stream_path(spark, source_dir, "chartevents"), None, _out(spark, "stream-hr", out_dir))


# ---------------------------------------------------------------- creatinine labels

def run_creatinine_aki_flags(spark: SparkSession, folder: str, file_filter: str | None, cohort: DataFrame,
                             out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """AKI labels per cohort admission, upserted as lab results stream in (stream-static join)."""
    labs = stream_source(spark, folder, "labevents", file_filter, max_files_per_trigger)
    readings = creatinine_readings(labs).select("subject_id", "hadm_id", "charttime", "valuenum")
    aligned = align_events(readings, cohort, ADMISSION_KEYS)
    extremes = aligned.groupBy(*ADMISSION_KEYS).agg(
        F.min(F.when(in_window("h", -6, 48), F.col("valuenum"))).alias("creatinine_baseline"),
        F.max(F.when(in_window("h", 0, 168), F.col("valuenum"))).alias("creatinine_max_7d"),
    )
    target = f"{out}/lab_features"

    def sink(batch: DataFrame, batch_id: int) -> None:
        complete = batch.filter(F.col("creatinine_baseline").isNotNull() & F.col("creatinine_max_7d").isNotNull())
        append_changes(label_creatinine(complete).select(*LAB_FEATURE_COLUMNS), target, batch_id)

    _run(extremes.writeStream.outputMode("update").foreachBatch(sink), f"{out}/_checkpoint")
    return newest_rows(
        spark, target, ["hadm_id"],
        "subject_id bigint, hadm_id bigint, creatinine_baseline double, creatinine_max_7d double, "
        "creatinine_rise double, creatinine_ratio double, aki_flag int"
    )


def stream_creatinine_aki_flags(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """AKI labels for the DKA cohort maintained while lab results stream in."""
    out = _out(spark, "stream-aki", out_dir)
    cohort = checkpoint(FeaturePipeline.from_dir(spark, source_dir).cohort)
    return run_creatinine_aki_flags(spark, table_stream_path(spark, source_dir, "labevents"), None, cohort, out)


# ---------------------------------------------------------------- de-duplicated chart table

def run_chartevents_dedup(spark: SparkSession, folder: str, file_filter: str | None, out: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each charted measurement once, whatever its lateness or number of copies.

    A streaming aggregate keyed by the measurement columns keeps, in Spark's state store,
    the smallest ``row_id`` and the micro-batch times the measurement was first and last
    seen.  In update mode a batch emits the measurements it touched; those first seen in
    this batch (first = last) are appended with the smallest ``row_id`` of the batch, and
    copies arriving in later batches only update state.  The batch time is recorded in
    the offset log, so a replayed batch appends exactly the same rows.
    """
    events = stream_source(spark, folder, "chartevents", file_filter, max_files_per_trigger)
    schema = SCHEMAS["chartevents"]
    # Dealt out first, or each task would collect the measurements of its part of a file, which can be millions.
    stamped = events.repartition("row_id").withColumn("_batch_time", F.current_timestamp())
    seen = stamped.groupBy(*MEASUREMENT_COLUMNS).agg(
        F.min("row_id").alias("row_id"),
        F.min("_batch_time").alias("_first_seen"),
        F.max("_batch_time").alias("_last_seen"),
    )
    target = f"{out}/chartevents_clean"

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.filter(F.col("_first_seen") == F.col("_last_seen")).select(*schema.fieldNames())
        # One folder per batch: a replayed batch rewrites only its own folder.
        fresh.write.mode("overwrite").parquet(f"{target}/batch={batch_id:020d}")

    _run(seen.writeStream.outputMode("update").foreachBatch(sink), f"{out}/_checkpoint")
    try:
        return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # nothing has arrived yet
            raise
        return spark.createDataFrame([], schema)


def stream_chartevents_dedup(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Charted values appended to a clean table as they stream in, each measurement once."""
    return run_chartevents_dedup(spark, table_stream_path(spark, source_dir, "chartevents"), None, _out(spark, "stream-dedup", out_dir))
