"""DuckDB reference queries for the ``balancing`` jobs that use no random sampling."""

from tacklewise.plans.examples_sql import EXAMPLES_CTE, ID_COLUMNS

CLASS_SIZES = f"""
WITH {EXAMPLES_CTE}, sizes AS (SELECT class, count(*) AS row_count FROM examples GROUP BY class)
SELECT class, row_count, row_count / (SELECT count(*) FROM examples) AS share,
    class = (SELECT class FROM sizes ORDER BY row_count, class LIMIT 1) AS is_minority,
    max(row_count) OVER () - row_count AS shortfall,
    shortfall / row_count AS sampling_ratio
FROM sizes"""

FRAMES_BY_PLAY_BUCKET = f"""
SELECT {ID_COLUMNS}, (('0x' || md5(game_id || ':' || play_id)[1:8])::BIGINT % 100)::INTEGER AS bucket,
    CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split
FROM tracking"""
