"""DuckDB SQL equivalents of the ``quality`` jobs."""

from tacklewise.plans.examples_sql import ID_COLUMNS, WEEK_EXPR, valid_or_null
from tacklewise.sources.schemas import COLUMNS, KEYS

KEY_STATS = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, count(*) AS row_count, {len(COLUMNS[table])} AS column_count,
    count(DISTINCT [{", ".join(key)}]) AS distinct_keys,
    row_count - distinct_keys AS surplus_rows,
    count(*) FILTER ({" OR ".join(f"{column} IS NULL" for column in key)}) AS null_key_rows
FROM {table}""" for table, key in KEYS.items())


def build_missing_values_query(relation: str, column_types: dict[str, str]) -> str:
    """Build a query that counts the rows and per-column missing values of ``relation``."""
    missing_exprs = [
        f"count(*) - count({valid_or_null(name, dtype)})"
        for name, dtype in column_types.items()
    ]
    return f"""
SELECT *, missing_rows / nullif(row_count, 0) AS missing_share FROM (
    SELECT unnest({list(column_types)}) AS column_name, row_count, unnest(missing) AS missing_rows
    FROM (SELECT count(*) AS row_count, [{", ".join(missing_exprs)}] AS missing FROM {relation})
)"""


MISSING_VALUES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, * FROM ({build_missing_values_query(table, COLUMNS[table])})"
    for table in KEYS
)

FIRST_TRACKING_ROWS = f"""
SELECT row_number() OVER (
        ORDER BY game_id, play_id, player_id NULLS LAST, frame_id
    )::INTEGER AS place,
    {ID_COLUMNS}, club, play_direction, dis, o, dir, file_name
FROM tracking QUALIFY place <= 20"""

FILE_AND_GAME_WEEKS = f"""
SELECT game_id, file_name, file_week, week AS game_week, row_count, CASE
    WHEN games.game_id IS NULL THEN 'no_game'
    WHEN file_week IS NULL OR week IS NULL THEN 'no_week'
    WHEN file_week = week THEN 'match'
    WHEN file_week > week THEN 'late'
    ELSE 'early' END AS status
FROM (SELECT game_id, file_name, {WEEK_EXPR} AS file_week, count(*) AS row_count
    FROM tracking GROUP BY ALL)
LEFT JOIN games USING (game_id)"""

UNMATCHED_CREDITS = """
SELECT * FROM (
    SELECT game_id, play_id, player_id,
        EXISTS (FROM tracking t WHERE t.game_id = c.game_id AND t.play_id = c.play_id
            AND t.player_id = c.player_id) AS has_tracking,
        EXISTS (FROM plays p WHERE p.game_id = c.game_id AND p.play_id = c.play_id) AS has_play,
        EXISTS (FROM games g WHERE g.game_id = c.game_id) AS has_game,
        EXISTS (FROM players p WHERE p.player_id = c.player_id) AS has_player,
        source_rows
    FROM (SELECT game_id, play_id, player_id, count(*) AS source_rows FROM tackles GROUP BY ALL) c
) WHERE NOT (has_tracking AND has_play AND has_game AND has_player)"""
