"""Reference SQL (DuckDB) for the preparation steps that SQL can state exactly."""

from cohortlab.plans.cohort_sql import FEATURE_TABLE_CTES

ONE_HOT_INDICATORS_SQL = FEATURE_TABLE_CTES + """,
vals AS (
    SELECT icustay_id, 'gender' AS source_column, gender AS value FROM features
    UNION ALL SELECT icustay_id, 'ethnicity', ethnicity FROM features
    UNION ALL SELECT icustay_id, 'admission_type', admission_type FROM features
    UNION ALL SELECT icustay_id, 'insurance', insurance FROM features
),
levels AS (SELECT DISTINCT source_column, value AS level FROM vals WHERE value IS NOT NULL),
kept AS (
    SELECT source_column, level FROM levels l
    WHERE level > (SELECT MIN(level) FROM levels m WHERE m.source_column = l.source_column)
)
SELECT v.icustay_id, v.source_column, k.level, v.source_column || '_' || k.level AS feature_name,
       CAST(COALESCE(v.value = k.level, FALSE) AS INTEGER) AS indicator
FROM vals v JOIN kept k ON k.source_column = v.source_column"""

_NUMERIC = ["age", "weight_kg", "gcs_first", "creatinine_baseline", "creatinine_max_7d", "creatinine_rise",
            "creatinine_ratio"]

STANDARDIZED_FEATURES_SQL = FEATURE_TABLE_CTES + """,
s AS (SELECT """ + ", ".join(f"AVG({c}) AS m_{c}, STDDEV_POP({c}) AS s_{c}" for c in _NUMERIC) + """ FROM features)
SELECT icustay_id, """ + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in _NUMERIC
) + " FROM features, s"

CLASS_WEIGHTS_SQL = FEATURE_TABLE_CTES + """,
c AS (SELECT aki_flag, COUNT(*) AS n_class FROM features GROUP BY aki_flag)
SELECT aki_flag, n_class,
       (SELECT SUM(n_class) FROM c) / ((SELECT COUNT(*) FROM c) * n_class) AS weight
FROM c"""
