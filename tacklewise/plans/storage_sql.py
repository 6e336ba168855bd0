"""DuckDB SQL equivalents of the ``storage`` jobs."""

from tacklewise.plans.examples_sql import (
    EXAMPLES_CTE,
    ID_COLUMNS,
    STORED_FEATURES,
    WEEK_EXPR,
)

EXAMPLES_BY_WEEK = f"""
WITH {EXAMPLES_CTE} SELECT {WEEK_EXPR} AS week, {ID_COLUMNS}, {STORED_FEATURES}, class FROM examples"""

TRACKING_BY_WEEK = f"""
SELECT {WEEK_EXPR} AS week, count(*) AS row_count,
    count(DISTINCT game_id) AS game_count,
    count(DISTINCT (game_id, play_id)) AS play_count,
    count(*) FILTER (player_id IS NULL) AS ball_rows,
    min(frame_time) AS first_time, max(frame_time) AS last_time
FROM tracking GROUP BY 1"""

UNCHANGED_PLAYS = "SELECT * FROM plays"
