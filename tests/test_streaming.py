"""Streaming jobs: results after a stop and restart equal the batch computation."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cohortlab.operators.events import (
    HEART_RATE_ITEMS,
    MEASUREMENT_COLUMNS,
    WEIGHT_ITEMS,
    dedupe_measurements,
    valid_chart_values,
    weight_condition,
)
from cohortlab.plans.cohort import FeaturePipeline, creatinine_aki_labels
from cohortlab.sources.tables import SourceTables
from cohortlab.streaming import jobs
from tests.oracle import assert_frames_match


def _chunk(table_path, folder, parts, first, last):
    """Write rows of ``table_path`` as ``parts`` files in arrival order; keep chunks first..last."""
    os.makedirs(folder, exist_ok=True)
    t = pq.read_table(table_path)
    step = -(-t.num_rows // parts)
    for i in range(first, last):
        path = os.path.join(folder, f"chunk_{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _sorted(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


def test_first_weight_survives_restart(spark, sf01, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    path = os.path.join(sf01, "chartevents.parquet")
    _chunk(path, feed, 4, 0, 2)
    jobs.run_first_weight(spark, feed, None, out, max_files_per_trigger=1)
    _chunk(path, feed, 4, 2, 4)
    got = jobs.run_first_weight(spark, feed, None, out, max_files_per_trigger=1)
    ce = SourceTables(spark, sf01).chartevents.filter(
        F.col("icustay_id").isNotNull() & F.col("itemid").isin(list(WEIGHT_ITEMS))
    )
    pair = F.struct(F.col("charttime").alias("t"), F.col("valuenum").alias("v"))
    exp = valid_chart_values(ce).filter(weight_condition()).groupBy("icustay_id").agg(F.min(pair).alias("f"))
    exp = exp.select("icustay_id", F.col("f.t").alias("first_charttime"), F.col("f.v").alias("weight_kg"))
    assert_frames_match(_sorted(got, ["icustay_id"]), _sorted(exp, ["icustay_id"]))


def test_hourly_heart_rate_survives_restart(spark, sf01, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    path = os.path.join(sf01, "chartevents.parquet")
    _chunk(path, feed, 4, 0, 3)
    jobs.run_hourly_heart_rate(spark, feed, None, out, max_files_per_trigger=2)
    _chunk(path, feed, 4, 3, 4)
    got = jobs.run_hourly_heart_rate(spark, feed, None, out, max_files_per_trigger=2)
    vals = dedupe_measurements(valid_chart_values(SourceTables(spark, sf01).chartevents, HEART_RATE_ITEMS))
    exp = vals.groupBy("icustay_id", F.date_trunc("hour", "charttime").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_values"), F.avg("valuenum").alias("mean_hr"),
        F.min("valuenum").alias("min_hr"), F.max("valuenum").alias("max_hr"),
    )
    keys = ["icustay_id", "window_start"]
    assert_frames_match(_sorted(got, keys), _sorted(exp, keys))


def test_creatinine_flags_survive_restart(spark, sf01, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    path = os.path.join(sf01, "labevents.parquet")
    cohort = FeaturePipeline.from_dir(spark, sf01).cohort
    _chunk(path, feed, 4, 0, 1)
    jobs.run_creatinine_aki_flags(spark, feed, None, cohort, out, max_files_per_trigger=1)
    _chunk(path, feed, 4, 1, 4)
    got = jobs.run_creatinine_aki_flags(spark, feed, None, cohort, out, max_files_per_trigger=1)
    exp = creatinine_aki_labels(spark, sf01)
    assert_frames_match(_sorted(got, ["hadm_id"]), _sorted(exp, ["hadm_id"]))


@pytest.mark.parametrize("folder_fixture", ["sf01", "odd_dir"])
def test_chart_dedup_keeps_each_measurement_once(spark, tmp_path, request, folder_fixture):
    source = request.getfixturevalue(folder_fixture)
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    path = os.path.join(source, "chartevents.parquet")
    _chunk(path, feed, 3, 0, 2)
    jobs.run_chartevents_dedup(spark, feed, None, out, max_files_per_trigger=1)
    _chunk(path, feed, 3, 2, 3)
    got = jobs.run_chartevents_dedup(spark, feed, None, out, max_files_per_trigger=1)
    exp = dedupe_measurements(SourceTables(spark, source).chartevents, MEASUREMENT_COLUMNS)
    assert got.count() == exp.count()
    assert got.select(*MEASUREMENT_COLUMNS).distinct().count() == exp.count()


@pytest.mark.parametrize("job,table,key", [
    (jobs.stream_first_weight, "chartevents", ["icustay_id"]),
    (jobs.stream_hourly_heart_rate, "chartevents", ["icustay_id", "window_start"]),
    (jobs.stream_creatinine_aki_flags, "labevents", ["hadm_id"]),
    (jobs.stream_chartevents_dedup, "chartevents", ["row_id"]),
])
def test_a_table_of_several_part_files_streams_like_one_file(spark, sf001, tmp_path, job, table, key):
    for path in Path(sf001).glob("*.parquet"):
        if path.stem != table:
            (tmp_path / path.name).symlink_to(path)
    spark.read.parquet(f"{sf001}/{table}.parquet").coalesce(1).write.option("maxRecordsPerFile", 3000).parquet(str(tmp_path / f"{table}.parquet"))
    parts, whole = (job(spark, d).select(*key).distinct().count() for d in (str(tmp_path), sf001))
    assert parts == whole > 0


def test_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        jobs.stream_first_weight(spark, str(tmp_path))
