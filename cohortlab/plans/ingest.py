"""Ingest jobs: declared-schema load, de-duplication, quarantine and an item-clustered clean table.

Raw event extracts repeat rows (a lab result delivered twice, a charted value stored
twice under a new ``row_id``), reference unknown items and carry error flags.  These jobs
keep one copy of each, route unusable rows to a quarantine table with the reason, and
write the clean rows partitioned by ``itemid`` so later jobs read only the items they
need.  The clean table is range-partitioned on ``(itemid, charttime)`` before the write,
so a hot item (heart rate holds a tenth of all chart rows) is spread over many writer
tasks instead of one, and each file is sorted by time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.events import MEASUREMENT_COLUMNS, dedupe_measurements
from cohortlab.session import checkpoint, new_run_dir
from cohortlab.sources.tables import SCHEMAS, SourceTables


#: Rows that a task sorts or tells apart, all of which it may hold in memory.
TASK_ROWS = 500_000


def _tasks(rows: DataFrame, least: int) -> int:
    """Tasks that the rows take, so that the memory of one doesn't grow with the table."""
    return max(least, math.ceil(rows.count() / TASK_ROWS))


def deal_by(events: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows that are equal in ``columns`` in one task, before they are told apart.

    Without this, each task would first collect the different rows of its part of a file, which can be millions.
    """
    return events.repartition(_tasks(events, events.sparkSession.sparkContext.defaultParallelism), *columns)


def _write_clean_and_quarantine(flagged: DataFrame, columns: list[str], out: str) -> DataFrame:
    flagged = checkpoint(flagged)
    spark = flagged.sparkSession
    clean = flagged.filter(F.col("reason").isNull()).select(*columns)
    parts = _tasks(clean, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    (
        clean.repartitionByRange(parts, "itemid", "charttime", "row_id")
        .sortWithinPartitions("itemid", "charttime", "row_id")
        .write.partitionBy("itemid").parquet(f"{out}/clean")
    )
    flagged.filter(F.col("reason").isNotNull()).select(*columns, "reason").write.parquet(
        f"{out}/quarantine"
    )
    return spark.read.parquet(f"{out}/clean").select(*columns)


def _known_items(d_items: DataFrame, linksto: str) -> DataFrame:
    return d_items.filter(F.col("linksto") == linksto).select("itemid", F.lit(True).alias("_known")).distinct()


def clean_chartevents(chartevents: DataFrame, d_items: DataFrame) -> DataFrame:
    """One row per measurement (smallest ``row_id``), with ``reason`` NULL when usable."""
    # Copies agree in the other columns too, and 0.0 and -0.0 are one number but not dealt alike.
    dealt = deal_by(chartevents, [c for c in MEASUREMENT_COLUMNS if c != "valuenum"])
    kept = dedupe_measurements(dealt, MEASUREMENT_COLUMNS)
    flagged = kept.join(_known_items(d_items, "chartevents"), "itemid", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_item"))
        .when(F.col("charttime").isNull(), F.lit("missing_charttime"))
        .when(F.coalesce(F.col("error") == 1, F.lit(False)), F.lit("error_flag"))
    )
    return flagged.withColumn("reason", reason).drop("_known")


def clean_labevents(labevents: DataFrame, d_items: DataFrame) -> DataFrame:
    """One row per ``row_id`` (repeated deliveries dropped), with ``reason`` NULL when usable."""
    kept = deal_by(labevents, ["row_id"]).dropDuplicates(["row_id"])
    flagged = kept.join(_known_items(d_items, "labevents"), "itemid", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_item"))
        .when(F.col("charttime").isNull(), F.lit("missing_charttime"))
    )
    return flagged.withColumn("reason", reason).drop("_known")


def ingest_chartevents(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean charted values (all 15 columns); writes ``clean`` (by itemid) and ``quarantine``."""
    t = SourceTables(spark, source_dir)
    out = (out_dir or new_run_dir(spark, "ingest-chartevents")).rstrip("/")
    flagged = clean_chartevents(t.chartevents, t.d_items)
    return _write_clean_and_quarantine(flagged, SCHEMAS["chartevents"].fieldNames(), out)


def ingest_labevents(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean lab results (all 9 columns); writes ``clean`` (by itemid) and ``quarantine``."""
    t = SourceTables(spark, source_dir)
    out = (out_dir or new_run_dir(spark, "ingest-labevents")).rstrip("/")
    flagged = clean_labevents(t.labevents, t.d_items)
    return _write_clean_and_quarantine(flagged, SCHEMAS["labevents"].fieldNames(), out)
