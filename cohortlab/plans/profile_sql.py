"""Reference SQL (DuckDB) for the profiling jobs over ``population_wide``.

The per-column queries are spelled out from the declared schema of the table, one
``UNION ALL`` branch per column.  Quantiles use ``quantile_cont`` (linear
interpolation at ``p * (n - 1)``).
"""

from cohortlab.sources.tables import SCHEMAS

_WIDE = SCHEMAS["population_wide"]
_COLUMNS = _WIDE.fieldNames()
_NUMERIC = [f.name for f in _WIDE.fields if f.dataType.typeName() in ("long", "double", "integer")]
_TEXT = [f.name for f in _WIDE.fields if f.dataType.typeName() == "string"]
_BODY = ["age", "weight", "height", "infusion_volume", "total_urine_output"]

TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS ordinal, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS data_type, (SELECT COUNT(*) FROM population_wide) AS n_rows, "
    f"CAST({len(_COLUMNS)} AS INTEGER) AS n_columns"
    for i, f in enumerate(_WIDE.fields)
)

MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) - COUNT({c}) AS n_missing, "
    f"100.0 * (COUNT(*) - COUNT({c})) / COUNT(*) AS pct_missing FROM population_wide"
    for c in _COLUMNS
)

SPARSE_COLUMN_DECISIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, 100.0 * (COUNT(*) - COUNT({c})) / COUNT(*) AS pct_missing, "
    f"100.0 * (COUNT(*) - COUNT({c})) / COUNT(*) <= 22 AS kept FROM population_wide"
    for c in _COLUMNS
)

MISSING_MAP_SQL = """
WITH b AS (SELECT MIN(icustay_id) AS lo, MAX(icustay_id) AS hi FROM population_wide),
t AS (
    SELECT p.*, CAST(CASE WHEN b.hi = b.lo THEN 0
        ELSE LEAST(FLOOR(20.0 * CAST(p.icustay_id - b.lo AS DOUBLE) / CAST(b.hi - b.lo AS DOUBLE)), 19) END AS INTEGER) AS bucket
    FROM population_wide p, b
)
""" + "\nUNION ALL\n".join(
    f"SELECT bucket, '{c}' AS column_name, COUNT(*) AS n_rows, "
    f"(COUNT(*) - COUNT({c})) / COUNT(*) AS missing_share FROM t GROUP BY bucket"
    for c in _COLUMNS
)

NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS n, AVG({c}) AS mean, STDDEV_SAMP({c}) AS std, "
    f"CAST(MIN({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(MAX({c}) AS DOUBLE) AS max, quantile_cont({c}, 0.5) AS median, "
    f"COUNT(*) - COUNT({c}) AS missing_values FROM population_wide"
    for c in _NUMERIC
)

CATEGORICAL_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c}) AS unique_values, "
    f"(SELECT {c} FROM population_wide WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC, {c} LIMIT 1) AS most_frequent, "
    f"(SELECT COUNT(*) FROM population_wide WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC, {c} LIMIT 1) AS frequency, "
    f"COUNT(*) - COUNT({c}) AS missing_values FROM population_wide"
    for c in _TEXT
)

DESCRIBE_ALL_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{c}' AS column_name, COUNT({c}) AS n_present, CAST(NULL AS BIGINT) AS n_unique, "
        f"CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq, AVG({c}) AS mean, STDDEV_SAMP({c}) AS std, "
        f"CAST(MIN({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
        f"quantile_cont({c}, 0.75) AS q75, CAST(MAX({c}) AS DOUBLE) AS max FROM population_wide"
        for c in _NUMERIC
    ]
    + [
        f"SELECT '{c}' AS column_name, COUNT({c}) AS n_present, NULLIF(COUNT(DISTINCT {c}), 0) AS n_unique, "
        f"(SELECT {c} FROM population_wide WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC, {c} LIMIT 1) AS top, "
        f"(SELECT COUNT(*) FROM population_wide WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC, {c} LIMIT 1) AS freq, "
        f"NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, "
        f"NULL::DOUBLE AS q75, NULL::DOUBLE AS max FROM population_wide"
        for c in _TEXT
    ]
)

BOX_STATS_SQL = """
WITH long AS (
    SELECT 'age' AS variable, gender AS group_value, CAST(age AS DOUBLE) AS value
    FROM population_wide WHERE gender IS NOT NULL AND age IS NOT NULL
    UNION ALL
    SELECT 'weight', ethnicity, CAST(weight AS DOUBLE)
    FROM population_wide WHERE ethnicity IS NOT NULL AND weight IS NOT NULL
),
q AS (
    SELECT variable, group_value, COUNT(*) AS n, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM long GROUP BY variable, group_value
)
SELECT q.variable, q.group_value, q.n, q.q1, q.median, q.q3,
       MIN(CASE WHEN l.value >= q.q1 - 1.5 * (q.q3 - q.q1) THEN l.value END) AS whisker_low,
       MAX(CASE WHEN l.value <= q.q3 + 1.5 * (q.q3 - q.q1) THEN l.value END) AS whisker_high,
       COUNT(CASE WHEN l.value < q.q1 - 1.5 * (q.q3 - q.q1) OR l.value > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 END) AS n_outliers
FROM q JOIN long l ON l.variable = q.variable AND l.group_value = q.group_value
GROUP BY q.variable, q.group_value, q.n, q.q1, q.median, q.q3"""


def _bin(i: int, c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN b.hi{i} = b.lo{i} THEN 0 "
        f"ELSE CAST(LEAST(FLOOR(10.0 * ({c} - b.lo{i}) / (b.hi{i} - b.lo{i})), 9) AS INTEGER) END AS b{i}"
    )


PAIRWISE_BINS_SQL = (
    "WITH b AS (SELECT "
    + ", ".join(f"MIN({c}) AS lo{i}, MAX({c}) AS hi{i}" for i, c in enumerate(_BODY))
    + " FROM population_wide),\nbinned AS (SELECT "
    + ", ".join(_bin(i, c) for i, c in enumerate(_BODY))
    + " FROM population_wide, b)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{_BODY[i]}' AS x_column, '{_BODY[j]}' AS y_column, b{i} AS x_bin, b{j} AS y_bin, COUNT(*) AS n "
        f"FROM binned WHERE b{i} IS NOT NULL AND b{j} IS NOT NULL GROUP BY b{i}, b{j}"
        for i in range(len(_BODY))
        for j in range(i + 1, len(_BODY))
    )
)

DENSITY_CURVE_SQL = (
    "WITH s AS ("
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, COUNT({c}) AS n, STDDEV_SAMP({c}) AS sd, MIN({c}) AS lo, MAX({c}) AS hi "
        f"FROM population_wide" for c in _BODY
    )
    + """),
p AS (SELECT column_name, n, sd * pow(n, -0.2) AS h, lo, hi FROM s WHERE n >= 2 AND sd > 0),
g AS (
    SELECT p.column_name, p.n, p.h, CAST(t.i AS INTEGER) AS point_index,
           (p.lo - 3 * p.h) + t.i * ((p.hi + 3 * p.h) - (p.lo - 3 * p.h)) / 99 AS x
    FROM p, range(100) t(i)
),
vals AS ("""
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM population_wide WHERE {c} IS NOT NULL"
        for c in _BODY
    )
    + """)
SELECT g.column_name, g.point_index, g.x,
       SUM(exp(-((g.x - vals.v) / g.h) * ((g.x - vals.v) / g.h) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN vals ON vals.column_name = g.column_name
GROUP BY g.column_name, g.point_index, g.x, g.n, g.h"""
)

TWO_POINT_AKI_LABEL_SQL = """
SELECT subject_id, hadm_id, icustay_id,
       LEAST(creatinine_48hrs, creatinine_7days) AS baseline_creatinine,
       CASE WHEN COALESCE(creatinine_48hrs - LEAST(creatinine_48hrs, creatinine_7days) >= CAST(0.3 AS DOUBLE), FALSE)
              OR COALESCE(creatinine_7days >= CAST(1.5 AS DOUBLE) * LEAST(creatinine_48hrs, creatinine_7days), FALSE)
            THEN 1 ELSE 0 END AS AKI_diagnosis
FROM population_wide"""
