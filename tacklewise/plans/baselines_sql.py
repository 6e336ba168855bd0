"""DuckDB reference queries for the ``baselines`` jobs that have exact results."""

from tacklewise.plans.examples_sql import LABELLED_CTE

CONFUSION_COUNTS_CTE = f"""{LABELLED_CTE},
predicted AS (
    SELECT unnest([0, 30, 50, 70]) AS cut, class, dis FROM labelled WHERE isfinite(dis)
),
cells AS (
    SELECT cut,
        count(*) FILTER (class = 1 AND dis < cut / 100) AS tp,
        count(*) FILTER (class = 0 AND dis < cut / 100) AS fp,
        count(*) FILTER (class = 0 AND dis >= cut / 100) AS tn,
        count(*) FILTER (class = 1 AND dis >= cut / 100) AS fn
    FROM (SELECT unnest([0, 30, 50, 70]) AS cut) LEFT JOIN predicted USING (cut) GROUP BY cut
)"""

RULE_CONFUSION = f"""
WITH {CONFUSION_COUNTS_CTE}
SELECT cut, 0 AS class, tn AS predicted_0, fp AS predicted_1 FROM cells
UNION ALL SELECT cut, 1, fn, tp FROM cells"""

RULE_BINARY_METRICS = f"""
WITH {CONFUSION_COUNTS_CTE},
rates AS (SELECT *, tp / nullif(tp + fp, 0) AS p, tp / nullif(tp + fn, 0) AS r FROM cells)
SELECT cut, tp, fp, tn, fn, p AS "precision", r AS recall,
    (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy,
    2 * p * r / nullif(p + r, 0) AS f1, r AS tpr, tn / nullif(tn + fp, 0) AS tnr
FROM rates"""

RULE_WEIGHTED_METRICS = f"""
WITH {CONFUSION_COUNTS_CTE},
classes AS (
    SELECT cut, tp AS correct, tp + fp AS predictions, tp + fn AS frames FROM cells
    UNION ALL SELECT cut, tn, tn + fn, tn + fp FROM cells
),
rates AS (
    SELECT *, coalesce(correct / nullif(predictions, 0), 0) AS p,
        coalesce(correct / nullif(frames, 0), 0) AS r
    FROM classes
)
SELECT cut, sum(frames)::BIGINT AS row_count,
    sum(correct) / nullif(row_count, 0) AS accuracy,
    sum(p * frames) / nullif(row_count, 0) AS weighted_precision,
    sum(r * frames) / nullif(row_count, 0) AS weighted_recall,
    sum(coalesce(2 * p * r / nullif(p + r, 0), 0) * frames) / nullif(row_count, 0) AS weighted_f1
FROM rates GROUP BY cut"""

PASS_SCORES_CTE = """
pass_scores AS (
    SELECT pass_probability AS score, pass_result IS NOT NULL AS is_positive
    FROM plays WHERE isfinite(pass_probability)
)"""

AUC_FROM_RANK_SUMS = f"""
WITH {LABELLED_CTE}, {PASS_SCORES_CTE},
scores AS (
    SELECT 'pass' AS scorer, * FROM pass_scores
    UNION ALL SELECT 'tackle', -dis, class = 1 FROM labelled WHERE isfinite(dis)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY scorer ORDER BY score)
        + (count(*) OVER (PARTITION BY scorer, score) - 1) / 2 AS mid_rank
    FROM scores
)
SELECT scorer, count(*) FILTER (is_positive) AS positives,
    count(*) FILTER (NOT is_positive) AS negatives,
    (sum(mid_rank) FILTER (is_positive) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM (SELECT unnest(['pass', 'tackle']) AS scorer) LEFT JOIN ranked USING (scorer)
GROUP BY scorer"""

PASS_ROC_POINTS = f"""
WITH {PASS_SCORES_CTE},
points AS (
    SELECT DISTINCT dense_rank() OVER falling AS point_no, score AS threshold,
        count(*) FILTER (is_positive) OVER falling AS tp,
        count(*) FILTER (NOT is_positive) OVER falling AS fp
    FROM pass_scores WINDOW falling AS (ORDER BY score DESC)
    UNION ALL SELECT 0, NULL, 0, 0
)
SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr
FROM points"""
