"""Reference SQL (DuckDB) for the evaluation reports over ``model_scores``.

AUC is spelled out by brute force over all (positive, negative) pairs, which is an
independent route to the same number as the running-sum job.
"""

CONFUSION_MATRIX_SQL = """
WITH m AS (SELECT DISTINCT model FROM model_scores),
cells AS (SELECT m.model, a.v AS actual, p.v AS predicted
          FROM m, (VALUES (0), (1)) a(v), (VALUES (0), (1)) p(v)),
c AS (SELECT model, label AS actual, prediction AS predicted, COUNT(*) AS n
      FROM model_scores GROUP BY model, label, prediction)
SELECT cells.model, CAST(cells.actual AS INTEGER) AS actual, CAST(cells.predicted AS INTEGER) AS predicted,
       COALESCE(c.n, 0) AS n
FROM cells LEFT JOIN c ON c.model = cells.model AND c.actual = cells.actual AND c.predicted = cells.predicted"""

_COUNTS = """
c AS (
    SELECT model,
           CAST(SUM(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS DOUBLE) AS tp,
           CAST(SUM(CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END) AS DOUBLE) AS fp,
           CAST(SUM(CASE WHEN label = 1 AND prediction = 0 THEN 1 ELSE 0 END) AS DOUBLE) AS fn,
           CAST(SUM(CASE WHEN label = 0 AND prediction = 0 THEN 1 ELSE 0 END) AS DOUBLE) AS tn,
           COUNT(*) AS total
    FROM model_scores GROUP BY model
),
r AS (
    SELECT *,
        CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
        CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
        CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
        CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1
    FROM c
),
f AS (
    SELECT *,
        CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
        CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1
    FROM r
)"""

CLASSIFICATION_REPORT_SQL = "WITH " + _COUNTS + """
SELECT model, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(tn + fp AS BIGINT) AS support FROM f
UNION ALL SELECT model, '1', p1, r1, f1, CAST(tp + fn AS BIGINT) FROM f
UNION ALL SELECT model, 'accuracy', NULL, NULL, (tp + tn) / total, total FROM f
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM f
UNION ALL SELECT model, 'weighted avg', (p0 * (tn + fp) + p1 * (tp + fn)) / total,
                 (r0 * (tn + fp) + r1 * (tp + fn)) / total, (f0 * (tn + fp) + f1 * (tp + fn)) / total, total FROM f"""

_AUC = """
pos AS (SELECT model, score FROM model_scores WHERE label = 1),
neg AS (SELECT model, score FROM model_scores WHERE label = 0),
sizes AS (
    SELECT model, SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS n_pos,
           SUM(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS n_neg
    FROM model_scores GROUP BY model
),
pairs AS (
    SELECT pos.model, AVG(CASE WHEN pos.score > neg.score THEN 1.0 WHEN pos.score = neg.score THEN 0.5 ELSE 0.0 END) AS auc
    FROM pos JOIN neg ON pos.model = neg.model GROUP BY pos.model
),
aucs AS (
    SELECT sizes.model, CAST(sizes.n_pos AS BIGINT) AS n_pos, CAST(sizes.n_neg AS BIGINT) AS n_neg, pairs.auc
    FROM sizes LEFT JOIN pairs ON pairs.model = sizes.model
)"""

ROC_AUC_SQL = "WITH " + _AUC + "\nSELECT * FROM aucs"

MODEL_COMPARISON_SQL = "WITH " + _AUC + """
SELECT aucs.model, ROUND(aucs.auc, 4) AS auc, n.n_rows
FROM aucs JOIN (SELECT model, COUNT(*) AS n_rows FROM model_scores GROUP BY model) n ON n.model = aucs.model"""

CALIBRATION_CURVE_SQL = """
SELECT model, CAST(LEAST(FLOOR(score * 10), 9) AS INTEGER) AS bin, COUNT(*) AS n,
       AVG(score) AS mean_score, AVG(CAST(label AS DOUBLE)) AS observed_rate
FROM model_scores GROUP BY model, CAST(LEAST(FLOOR(score * 10), 9) AS INTEGER)"""

ROC_CURVE_SQL = """
WITH pn AS (
    SELECT model, SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS P, SUM(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS N
    FROM model_scores GROUP BY model
),
s AS (
    SELECT model, score, SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
           SUM(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg
    FROM model_scores GROUP BY model, score
),
c AS (
    SELECT model, score,
           SUM(pos) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tps,
           SUM(neg) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fps,
           ROW_NUMBER() OVER (PARTITION BY model ORDER BY score DESC) AS rn,
           COUNT(*) OVER (PARTITION BY model) AS cnt
    FROM s
),
d AS (
    SELECT *, LAG(tps) OVER o AS ltp, LEAD(tps) OVER o AS ntp, LAG(fps) OVER o AS lfp, LEAD(fps) OVER o AS nfp
    FROM c WINDOW o AS (PARTITION BY model ORDER BY score DESC)
),
k AS (
    SELECT model, score, tps, fps FROM d
    WHERE rn = 1 OR rn = cnt OR ltp - 2 * tps + ntp <> 0 OR lfp - 2 * fps + nfp <> 0
    UNION ALL SELECT model, CAST('inf' AS DOUBLE), 0, 0 FROM pn
)
SELECT k.model, CAST(ROW_NUMBER() OVER (PARTITION BY k.model ORDER BY k.score DESC) - 1 AS INTEGER) AS point_index,
       k.score AS threshold, k.fps / pn.N AS fpr, k.tps / pn.P AS tpr
FROM k JOIN pn ON pn.model = k.model
WHERE pn.P > 0 AND pn.N > 0"""

# Placements by comparing every positive with every negative; the normal distribution by Simpson's rule.
AUC_DIFFERENCE_SQL = """
WITH scores AS (SELECT DISTINCT model, icustay_id, label, score FROM model_scores),
both_scored AS (
    SELECT a.model AS model_a, b.model AS model_b, icustay_id, a.label, a.score AS score_a, b.score AS score_b
    FROM scores a JOIN scores b USING (icustay_id) WHERE a.model < b.model
),
compared AS (
    SELECT p.model_a, p.model_b, p.icustay_id AS positive, n.icustay_id AS negative,
           (sign(p.score_a - n.score_a) - sign(p.score_b - n.score_b)) / 2.0::DOUBLE AS d
    FROM both_scored p JOIN both_scored n USING (model_a, model_b) WHERE p.label = 1 AND n.label = 0
),
pos AS (SELECT model_a, model_b, positive, avg(d) AS d FROM compared GROUP BY ALL),
neg AS (SELECT model_a, model_b, negative, avg(d) AS d FROM compared GROUP BY ALL),
errors AS (
    SELECT model_a, model_b, n_pos, n_neg, auc_diff, sqrt(var_pos / n_pos + var_neg / n_neg) AS std_error
    FROM (SELECT model_a, model_b, count_if(label = 1) AS n_pos, count_if(label = 0) AS n_neg FROM both_scored GROUP BY ALL)
    LEFT JOIN (SELECT model_a, model_b, avg(d) AS auc_diff, var_samp(d) AS var_pos FROM pos GROUP BY ALL) USING (model_a, model_b)
    LEFT JOIN (SELECT model_a, model_b, var_samp(d) AS var_neg FROM neg GROUP BY ALL) USING (model_a, model_b)
),
tested AS (SELECT *, auc_diff / nullif(std_error, 0) AS z FROM errors)
SELECT model_a, model_b, n_pos, n_neg, round(auc_diff, 6) AS auc_diff, round(std_error, 6) AS std_error, round(z, 6) AS z_value,
       round(1 - sqrt(2 / pi()) * abs(z) / 6000 * (
           SELECT sum(CASE WHEN i IN (0, 2000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END * exp(-pow(z * i / 2000, 2) / 2))
           FROM range(2001) steps(i)), 6) AS p_value
FROM tested"""
