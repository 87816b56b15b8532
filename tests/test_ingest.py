"""Ingest jobs and the final state of the streaming jobs against reference SQL."""

import pytest
from pyspark.sql import functions as F

from cohortlab.plans import ingest, ingest_sql


def test_quarantine_and_clean_hold_every_kept_row_once(spark, odd_dir, tmp_path):
    out = str(tmp_path / "ce")
    clean = ingest.ingest_chartevents(spark, odd_dir, out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert "reason" in quarantine.columns
    kept = clean.count() + quarantine.count()
    from tests.oracle import duckdb_frame

    assert kept == len(duckdb_frame(ingest_sql.CHART_MEASUREMENTS_SQL, odd_dir))
    assert clean.select("row_id").intersect(quarantine.select("row_id")).count() == 0


def test_tasks_follow_the_rows_and_keep_copies_together(spark, monkeypatch):
    monkeypatch.setattr(ingest, "TASK_ROWS", 50)
    rows = spark.range(2000).selectExpr("id AS row_id", "id % 1000 AS subject_id")
    dealt = ingest.deal_by(rows, ["subject_id"]).withColumn("task", F.spark_partition_id())
    assert dealt.groupBy("task").count().count() >= 36  # of 40; a few may stay empty
    assert dealt.groupBy("subject_id").agg(F.countDistinct("task").alias("n")).where("n > 1").isEmpty()


def test_missing_declared_column_fails(spark, tmp_path):
    from cohortlab.sources.tables import SchemaMismatch, read_table

    spark.createDataFrame([(1, 2)], "row_id long, subject_id long").write.parquet(str(tmp_path / "labevents.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "labevents")
