"""DuckDB reference query for the ``importance`` job that does not require a model."""

from tacklewise.plans.examples_sql import EXAMPLES_CTE, cells

EXTREME_CORRELATIONS = f"""
WITH {EXAMPLES_CTE}, {cells("examples")},
measured AS (
    SELECT feature, corr(value, class) AS correlation, round(abs(correlation), 9) AS strength
    FROM cells GROUP BY feature HAVING count(DISTINCT value) > 1 AND count(DISTINCT class) > 1
)
SELECT 'top' AS side, row_number() OVER (ORDER BY strength DESC, feature)::INTEGER AS place,
    feature, correlation
FROM measured QUALIFY place <= 3
UNION ALL
SELECT 'bottom', row_number() OVER (ORDER BY strength, feature DESC)::INTEGER AS place,
    feature, correlation
FROM measured QUALIFY place <= 3"""
