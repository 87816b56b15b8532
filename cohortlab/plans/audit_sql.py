"""Reference SQL (DuckDB) for the audit of the source tables."""

SOURCE_AUDIT_SQL = """
WITH stays AS (
    SELECT s.intime, s.outtime, a.admittime, a.dischtime, a.hadm_id IS NOT NULL AS found
    FROM icustays s LEFT JOIN (SELECT DISTINCT * FROM admissions) a USING (subject_id, hadm_id)
),
labs AS (
    SELECT l.charttime, a.admittime, a.dischtime, a.hadm_id IS NOT NULL AS found
    FROM labevents l LEFT JOIN (SELECT DISTINCT * FROM admissions) a USING (subject_id, hadm_id) WHERE l.hadm_id IS NOT NULL
),
charts AS (
    SELECT c.charttime, s.intime, s.outtime, s.icustay_id IS NOT NULL AS found
    FROM chartevents c LEFT JOIN (SELECT DISTINCT * FROM icustays) s USING (subject_id, hadm_id, icustay_id)
    WHERE c.icustay_id IS NOT NULL
)
SELECT 'admission_patient' AS check_name, count(*) AS n_rows, count_if(subject_id NOT IN (SELECT subject_id FROM patients)) AS n_failed
FROM admissions
UNION ALL SELECT 'stay_admission', count(*), count_if(NOT found) FROM stays
UNION ALL SELECT 'diagnosis_admission', count(*), count_if((subject_id, hadm_id) NOT IN (SELECT (subject_id, hadm_id) FROM admissions))
FROM diagnoses_icd
UNION ALL SELECT 'lab_admission', count(*), count_if(NOT found) FROM labs
UNION ALL SELECT 'chart_stay_id', count(*), count_if(icustay_id IS NULL) FROM chartevents
UNION ALL SELECT 'chart_stay', count(*), count_if(NOT found) FROM charts
UNION ALL SELECT 'stay_time', count(*), count_if(intime < admittime OR outtime > dischtime) FROM stays WHERE found
UNION ALL SELECT 'lab_time', count(*), count_if(charttime < admittime OR charttime > dischtime) FROM labs WHERE found
UNION ALL SELECT 'chart_time', count(*), count_if(charttime < intime OR charttime > outtime) FROM charts WHERE found"""
