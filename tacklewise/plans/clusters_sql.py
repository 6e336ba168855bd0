"""DuckDB reference query for the ``clusters`` job that does not require a model."""

from tacklewise.plans.examples_sql import EXAMPLES_CTE, cells

SILHOUETTE_BY_CLASS = f"""
WITH {EXAMPLES_CTE}, {cells("examples")},
shapes AS (
    SELECT class AS target, feature, count(*) AS size,
        CASE WHEN min(value) = max(value) THEN min(value) ELSE avg(value) END AS mean,
        CASE WHEN min(value) = max(value) THEN 0 ELSE var_pop(value) END AS spread
    FROM cells GROUP BY class, feature
),
distances AS (
    SELECT class,
        sum(((value - mean) ** 2 + spread) * size / nullif(size - 1, 0))
            FILTER (target = class) AS inside,
        sum((value - mean) ** 2 + spread) FILTER (target <> class) AS outside
    FROM cells JOIN shapes USING (feature) GROUP BY row_no, class
)
SELECT scope, count(*) AS row_count, avg(silhouette) AS silhouette FROM (
    SELECT unnest([CASE WHEN class = 1 THEN 'made' ELSE 'missed' END, 'all']) AS scope,
        CASE WHEN outside IS NOT NULL
            THEN coalesce((outside - inside) / nullif(greatest(outside, inside), 0), 0)
        END AS silhouette
    FROM distances
) GROUP BY scope"""
