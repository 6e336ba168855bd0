"""DuckDB reference queries for the ``cleaning`` jobs."""

from tacklewise.plans.examples import FEATURES
from tacklewise.plans.examples_sql import (
    EXAMPLES_CTE,
    ID_COLUMNS,
    LABELLED_CTE,
    STORED_FEATURES,
    WEEK_EXPR,
    parse_number,
)
from tacklewise.plans.quality_sql import build_missing_values_query
from tacklewise.sources.schemas import COLUMNS

PLAYER_ATTRIBUTES_CTE = """
measures AS (
    SELECT player_id,
        CASE WHEN regexp_full_match(height, '[0-9]{1,2}-[0-9]{1,2}')
            THEN split_part(height, '-', 1)::DOUBLE * 30.48
                + split_part(height, '-', 2)::DOUBLE * 2.54 END AS height_cm,
        nullif(weight, 0)::DOUBLE * 0.453592 AS weight_kg,
        CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN nullif(year(TRY_CAST(birth_date AS DATE)), 0)::INTEGER END AS birth_year,
        2024 - birth_year AS age
    FROM players
)"""

CLOCK_SECONDS_EXPR = """
CASE WHEN regexp_matches(game_clock, '^[0-9]{1,4}:[0-9]{1,4}(:|$)')
    THEN split_part(game_clock, ':', 1)::INTEGER * 60 + split_part(game_clock, ':', 2)::INTEGER
END"""

MODELLING_TABLE = f"WITH {EXAMPLES_CTE} SELECT {STORED_FEATURES}, class FROM examples"

ENRICHED_MODELLING_TABLE = f"""
WITH {EXAMPLES_CTE}, {PLAYER_ATTRIBUTES_CTE}
SELECT {STORED_FEATURES}, age, height_cm, weight_kg, {CLOCK_SECONDS_EXPR} AS clock_seconds, class
FROM examples JOIN measures USING (player_id)
WHERE age + height_cm + weight_kg + clock_seconds IS NOT NULL"""

LABELLED_FRAMES = f"""
WITH {LABELLED_CTE}
SELECT {ID_COLUMNS}, {WEEK_EXPR} AS week, club, dis, {parse_number("o")} AS o, {parse_number("dir")} AS dir,
    quarter, down, yards_to_go, play_nullified_by_penalty, class
FROM labelled LEFT JOIN plays USING (game_id, play_id)"""

SINGLE_OUTCOME_FRAMES = f"""
SELECT {ID_COLUMNS}, club, tackle, missed_tackle
FROM tracking JOIN tackles USING (game_id, play_id, player_id)
WHERE coalesce(tackle, 1) <> 1 OR coalesce(missed_tackle, 1) <> 1"""

FRAMES_WITH_PLAYER_ATTRIBUTES = f"""
WITH {PLAYER_ATTRIBUTES_CTE}
SELECT {ID_COLUMNS}, height_cm, weight_kg, birth_year, age
FROM tracking LEFT JOIN measures USING (player_id)"""

PLAY_CLOCKS = f"SELECT game_id, play_id, game_clock, {CLOCK_SECONDS_EXPR} AS clock_seconds FROM plays"

FRAMES_WITH_PLAYS = "tracking LEFT JOIN plays USING (game_id, play_id)"

SPARSE_COLUMNS = f"""
SELECT column_name, missing_rows, missing_share, missing_rows * 5 > row_count * 3 AS is_dropped
FROM ({build_missing_values_query(FRAMES_WITH_PLAYS, COLUMNS["tracking"] | COLUMNS["plays"])})"""

VARIANCE_PER_COLUMN = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name,
    CASE WHEN count(*) > 1 AND count(DISTINCT {name}) = 1 THEN 0 ELSE var_samp({name}) END
        AS variance
FROM examples""" for name in [*FEATURES, "class"])

VARYING_COLUMNS = f"""
WITH {EXAMPLES_CTE}
SELECT *,
    column_name IN ('class', 'play_direction', 'o', 'dir', 'pass_length', 'defenders_in_the_box')
        AS is_exempt,
    is_exempt OR coalesce(variance > 0, false) AS is_kept
FROM ({VARIANCE_PER_COLUMN})"""
