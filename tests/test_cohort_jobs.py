"""Cohort, label and feature-table jobs against their reference SQL, on two data sets."""

import pytest

from cohortlab.plans import cohort as jobs


def test_cohort_has_one_stay_per_admission(spark, sf01):
    df = jobs.build_dka_cohort(spark, sf01)
    assert df.count() == df.select("hadm_id").distinct().count()


def test_stage_tables_are_sorted_by_subject(spark, sf01, tmp_path):
    df = jobs.final_feature_table(spark, sf01, out_dir=str(tmp_path))
    subjects = [r.subject_id for r in df.select("subject_id").collect()]
    assert subjects == sorted(subjects)
    for stage in ("final_population", "lab_features", "demographics_vitals", "final_features"):
        assert (tmp_path / stage).is_dir()


def _tables(spark, **frames):
    from cohortlab.sources.tables import SCHEMAS, FrameTables

    out = {}
    for name, rows in frames.items():
        out[name] = spark.createDataFrame(rows, SCHEMAS[name])
    return FrameTables(spark, out)


def test_cohort_fan_out_switch(spark):
    from datetime import datetime

    from cohortlab.operators.cohort import build_cohort

    t = _tables(
        spark,
        diagnoses_icd=[(1, 10, 100, 1, "25010"), (2, 10, 100, 2, "25012"), (3, 10, 100, 3, "25012")],
        icustays=[(7, 10, 100, "carevue", "MICU", "MICU", datetime(2100, 1, 1), datetime(2100, 1, 3), 2.0),
                  (5, 10, 100, "carevue", "MICU", "MICU", datetime(2100, 1, 1), datetime(2100, 1, 2), 1.0)],
    )
    one = build_cohort(t.diagnoses_icd, t.icustays).collect()
    assert [r.icustay_id for r in one] == [5]
    assert build_cohort(t.diagnoses_icd, t.icustays, keep_duplicates=True).count() == 2


def test_exclusion_removes_only_that_admission(spark):
    from datetime import datetime

    from cohortlab.operators.cohort import build_cohort

    t = _tables(
        spark,
        diagnoses_icd=[(1, 10, 100, 1, "25010"), (2, 10, 100, 2, "5856"), (3, 10, 101, 1, "25011")],
        icustays=[(1, 10, 100, "carevue", "MICU", "MICU", datetime(2100, 1, 1), None, None),
                  (2, 10, 101, "carevue", "MICU", "MICU", datetime(2100, 2, 1), None, None)],
    )
    assert [r.hadm_id for r in build_cohort(t.diagnoses_icd, t.icustays).collect()] == [101]


def test_label_rounding_switch(spark):
    from cohortlab.functions.clinical import windowed_label

    df = spark.createDataFrame([(1.0, 1.3), (0.9, 1.2), (0.5, 0.75), (0.4, 0.6)], "b double, p double")
    plain = [r[0] for r in df.select(windowed_label("p", "b")).collect()]
    rounded = [r[0] for r in df.select(windowed_label("p", "b", round_to=4)).collect()]
    assert plain == [1, 0, 1, 0]
    assert rounded == [1, 1, 1, 1]


def test_hour_offsets_truncate_or_count_boundaries(spark):
    from datetime import datetime, timedelta

    from cohortlab.functions.clinical import hours_since

    anchor = datetime(2100, 1, 1, 12, 30)
    rows = [(anchor, anchor + timedelta(minutes=m)) for m in (-420, -419, -60, -59, 2939, 2940)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, t timestamp_ntz")
    assert [r[0] for r in df.select(hours_since("t", "a")).collect()] == [-7, -6, -1, 0, 48, 49]
    assert [r[0] for r in df.select(hours_since("t", "a", boundaries=True)).collect()] == [-7, -7, -1, -1, 49, 49]


def test_calendar_age_counts_year_boundaries(spark):
    from datetime import datetime

    from cohortlab.functions.clinical import calendar_age

    df = spark.createDataFrame([(datetime(2018, 1, 1), datetime(2000, 12, 31))], "at timestamp_ntz, dob timestamp_ntz")
    assert df.select(calendar_age("at", "dob")).first()[0] == 18


def test_double_cohort_join_switch(spark):
    from datetime import datetime

    from cohortlab.operators.features import demographics_vitals

    t = _tables(
        spark,
        patients=[(10, "F", datetime(2050, 1, 1), None, 0)],
        admissions=[(100, 10, datetime(2100, 1, 1), datetime(2100, 1, 9), None, "EMERGENCY", "Private",
                     None, None, "WHITE", None, None, 0)],
        chartevents=[(1, 10, 100, 1, 762, datetime(2100, 1, 1, 1), None, None, "70", 70.0, "kg", 0, 0, None, None)],
    )
    cohort = spark.createDataFrame(
        [(10, 100, 1, datetime(2100, 1, 1), None), (10, 100, 2, datetime(2100, 1, 2), None)],
        "subject_id long, hadm_id long, icustay_id long, intime timestamp_ntz, outtime timestamp_ntz",
    )
    assert demographics_vitals(t.patients, t.admissions, t.chartevents, cohort).count() == 2
    assert demographics_vitals(t.patients, t.admissions, t.chartevents, cohort, keep_duplicates=True).count() == 4
