"""DuckDB reference queries for the ``features`` jobs that do not require eigenvectors."""

from tacklewise.plans.examples_sql import EXAMPLES_CTE, FEATURE_NAMES, ID_COLUMNS, cells

STANDARDISED_FEATURES = f"""
WITH {EXAMPLES_CTE}, {cells("examples")},
spreads AS (
    SELECT feature, avg(value) AS mean,
        CASE WHEN count(DISTINCT value) > 1 THEN stddev_samp(value) END AS deviation
    FROM cells GROUP BY feature
)
SELECT {ID_COLUMNS}, class, list(coalesce((value - mean) / deviation, 0) ORDER BY feature_no) AS scaled
FROM cells JOIN spreads USING (feature) GROUP BY row_no, {ID_COLUMNS}, class"""

FEATURE_PAIRS = f"""
WITH {EXAMPLES_CTE}, {cells("examples")},
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS row_count,
        min(a.value) < max(a.value) AND min(b.value) < max(b.value) AS both_vary,
        covar_samp(a.value, b.value) AS covariance, corr(a.value, b.value) AS correlation
    FROM cells a JOIN cells b USING (row_no) GROUP BY 1, 2
),
pairs AS (
    SELECT feature_a, unnest({FEATURE_NAMES}) AS feature_b
    FROM (SELECT unnest({FEATURE_NAMES}) AS feature_a)
)
SELECT feature_a, feature_b,
    CASE WHEN both_vary THEN covariance WHEN row_count > 1 THEN 0 END AS covariance,
    CASE WHEN both_vary THEN correlation END AS correlation
FROM pairs LEFT JOIN measured USING (feature_a, feature_b)"""
