"""Reference SQL (DuckDB) for the ingest jobs and for the final state of the streaming jobs.

A streaming job's table, once its stream is consumed, must equal a batch query over the
whole source table; these are those batch queries.
"""

_MEASUREMENT = (
    "subject_id, hadm_id, icustay_id, itemid, charttime, storetime, cgid, value, valuenum, "
    "valueuom, warning, error, resultstatus, stopped"
)

CHART_MEASUREMENTS_SQL = f"""
SELECT MIN(row_id) AS row_id, {_MEASUREMENT}
FROM chartevents GROUP BY {_MEASUREMENT}"""

CLEAN_CHARTEVENTS_SQL = f"""
WITH kept AS ({CHART_MEASUREMENTS_SQL})
SELECT * FROM kept
WHERE itemid IN (SELECT itemid FROM d_items WHERE linksto = 'chartevents')
  AND charttime IS NOT NULL AND error IS DISTINCT FROM 1"""

CLEAN_LABEVENTS_SQL = """
SELECT DISTINCT * FROM labevents
WHERE itemid IN (SELECT itemid FROM d_items WHERE linksto = 'labevents') AND charttime IS NOT NULL"""

FIRST_WEIGHT_SQL = """
SELECT icustay_id, MIN(charttime) AS first_charttime, arg_min(valuenum, (charttime, valuenum)) AS weight_kg
FROM chartevents
WHERE icustay_id IS NOT NULL AND itemid IN (762, 763, 3723, 3580) AND valuenum BETWEEN 20 AND 400
  AND error IS DISTINCT FROM 1
GROUP BY icustay_id"""

HOURLY_HEART_RATE_SQL = f"""
WITH vals AS (
    SELECT DISTINCT {_MEASUREMENT} FROM chartevents
    WHERE itemid IN (211, 220045) AND icustay_id IS NOT NULL AND valuenum IS NOT NULL
      AND error IS DISTINCT FROM 1
)
SELECT icustay_id, date_trunc('hour', charttime) AS window_start, COUNT(*) AS n_values,
       AVG(valuenum) AS mean_hr, MIN(valuenum) AS min_hr, MAX(valuenum) AS max_hr
FROM vals GROUP BY icustay_id, date_trunc('hour', charttime)"""
