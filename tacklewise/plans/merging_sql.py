"""DuckDB SQL equivalents of the ``merging`` jobs, using four explicit full outer joins."""

from tacklewise.plans.examples_sql import CLASS_EXPR, EXAMPLES_CTE, WEEK_EXPR

JOINS = {
    "tracking_games": (
        f"(SELECT *, {WEEK_EXPR} AS week FROM tracking)",
        "games",
        "game_id, week",
    ),
    "with_plays": ("tracking_games", "plays", "game_id, play_id"),
    "players_tackles": (
        "(SELECT * RENAME (display_name AS player_display_name) FROM players)",
        "tackles",
        "player_id",
    ),
    "wide": ("with_plays", "players_tackles", "game_id, play_id, player_id"),
}

MERGE_CTE = ",".join(f"""
{name} AS (
    SELECT * FROM (SELECT *, true AS {name}_left FROM {left})
    FULL JOIN (SELECT *, true AS {name}_right FROM {right}) USING ({keys})
)""" for name, (left, right, keys) in JOINS.items())

JOIN_SIDE_FLAGS = ", ".join(f"{name}_left, {name}_right" for name in JOINS)

MERGED_TABLE = f"""
WITH {MERGE_CTE}
SELECT game_id, play_id, player_id, display_name, frame_id, frame_time, jersey_number, club,
    play_direction, x, y, s, a, dis, o, dir, event, season, week,
    * EXCLUDE (
        game_id, play_id, player_id, display_name, frame_id, frame_time, jersey_number, club,
        play_direction, x, y, s, a, dis, o, dir, event, season, week,
        file_name, tackle, missed_tackle, player_display_name, {JOIN_SIDE_FLAGS}),
    player_display_name, {CLASS_EXPR} AS class
FROM wide"""

ROWS_PER_JOIN = f"WITH {MERGE_CTE}" + " UNION ALL ".join(f"""
SELECT '{name}' AS join_name,
    count(*) FILTER ({name}_left AND {name}_right) AS matched_rows,
    count(*) FILTER ({name}_right IS NULL) AS left_only_rows,
    count(*) FILTER ({name}_left IS NULL) AS right_only_rows,
    count(*) AS total_rows
FROM {name}""" for name in JOINS)

ROWS_PER_STAGE = f"""
WITH {MERGE_CTE}, {EXAMPLES_CTE},
standing AS (SELECT * FROM wide WHERE play_nullified_by_penalty <> 'Y')
SELECT 1 AS stage_no, 'merged' AS stage, count(*) AS row_count, 67 AS column_count FROM wide
UNION ALL SELECT 2, 'narrowed', count(*), 33 FROM wide
UNION ALL SELECT 3, 'no_penalty', count(*), 33 FROM standing
UNION ALL SELECT 4, 'recoded', count(*), 18 FROM standing
UNION ALL SELECT 5, 'complete', count(*), 18 FROM examples"""
