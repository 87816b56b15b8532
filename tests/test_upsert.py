"""Tables kept current by appended changes, and the feature table among them."""

from pyspark.sql import functions as F

from cohortlab.plans import upsert
from cohortlab.plans.cohort import feature_table
from cohortlab.plans.upsert import current_features, refresh_features, upsert_final_features
from cohortlab.sources.changes import append_changes, newest_rows
from cohortlab.sources.tables import FrameTables, SourceTables


def test_changes_replace_older_ones_and_can_run_again(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "k int, v string"

    def rows():
        return sorted(tuple(r) for r in newest_rows(spark, path, ["k"], schema).collect())

    assert rows() == []
    first, second = [(1, "a"), (2, None)], [(2, "b"), (3, "c")]
    for batch, changes in ((0, first), (1, second), (1, second), (0, first)):  # an old batch again, too
        append_changes(spark.createDataFrame(changes, schema), path, batch)
    assert rows() == [(1, "a"), (2, "b"), (3, "c")]
    append_changes(spark.createDataFrame([(2, "corrected")], schema), path, 1)
    append_changes(spark.createDataFrame([(1, None)], schema), path, 2)
    assert rows() == [(1, None), (2, "corrected"), (3, "c")]


def test_late_diagnoses_delete_and_insert_stays(spark, sf01, tmp_path):
    t, path = SourceTables(spark, sf01), str(tmp_path / "features")
    names = ("patients", "admissions", "icustays", "diagnoses_icd", "labevents", "chartevents")
    before = sorted(r.icustay_id for r in feature_table(spark, sf01).collect())
    first, second = feature_table(spark, sf01).orderBy("icustay_id").limit(2).collect()
    late = (t.diagnoses_icd.hadm_id == second.hadm_id)  # these codes arrive with the second refresh

    def refresh(number, diagnoses, touched):
        refresh_features(path, number, FrameTables(spark, {n: t.table(n) for n in names} | {"diagnoses_icd": diagnoses}), touched)

    def stays():
        return sorted(r.icustay_id for r in current_features(spark, path).collect())

    refresh(0, t.diagnoses_icd.where(~late), t.admissions)
    assert stays() == [s for s in before if s != second.icustay_id]
    end_stage = t.diagnoses_icd.where(F.col("hadm_id") == first.hadm_id).limit(1).withColumn("icd9_code", F.lit("5856"))
    for _ in range(2):
        refresh(1, t.diagnoses_icd.unionByName(end_stage), t.admissions.where(F.col("hadm_id").isin(first.hadm_id, second.hadm_id)))
        assert stays() == [s for s in before if s != first.icustay_id]


def test_each_refresh_reads_only_patients_admitted_in_its_month(spark, sf001, tmp_path, monkeypatch):
    read = []

    def note(path, number, sources):
        read.append([{r[0] for r in sources.table(n).select("subject_id").collect()} for n in ("patients", "admissions")])

    monkeypatch.setattr(upsert, "refresh_features", note)
    upsert_final_features(spark, sf001, str(tmp_path))
    assert read and all(patients == admitted for patients, admitted in read)
