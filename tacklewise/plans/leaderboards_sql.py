"""DuckDB SQL equivalents of the ``leaderboards`` jobs."""

from tacklewise.plans.deliveries_sql import RECORDS_CTE, build_records_query
from tacklewise.plans.examples_sql import CLASS_EXPR, LABELLED_CTE, WEEK_EXPR

CREDITED_CTE = f"""
credited AS (
    SELECT game_id, play_id, player_id, club, {CLASS_EXPR} AS class
    FROM tackles LEFT JOIN tracking USING (game_id, play_id, player_id)
    WHERE {CLASS_EXPR} IS NOT NULL AND play_id IS NOT NULL AND player_id IS NOT NULL
)"""


def build_leaderboards_query(
    team_relation: str, player_relation: str, metric: str
) -> str:
    """Build a query for the four leaderboards, ranked by row counts in the two given relations."""
    outcome_expr = "CASE WHEN class = 1 THEN 'made' ELSE 'missed' END"
    return f"""
SELECT board, place, club, player_id, display_name, {metric}
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY board ORDER BY {metric} DESC, club NULLS LAST, player_id
    )::INTEGER AS place
    FROM (
        SELECT 'team_' || {outcome_expr} AS board, club, NULL::BIGINT AS player_id, count(*) AS {metric}
        FROM {team_relation} GROUP BY class, club
        UNION ALL
        SELECT 'player_' || {outcome_expr}, NULL, player_id, count(*)
        FROM {player_relation} GROUP BY class, player_id
    )
) LEFT JOIN players USING (player_id)
WHERE place <= 3"""


FRAME_LEADERBOARDS = (
    f"WITH {CREDITED_CTE} {build_leaderboards_query('credited', 'credited', 'frames')}"
)

DELIVERED_FRAME_LEADERBOARDS = f"""
WITH {RECORDS_CTE}, tracking AS ({build_records_query("tracking")}), tackles AS ({build_records_query("tackles")}),
{CREDITED_CTE} {build_leaderboards_query("credited", "credited", "frames")}"""

ATTEMPT_LEADERBOARDS = f"""
WITH {CREDITED_CTE},
club_attempts AS (SELECT DISTINCT * FROM credited),
player_attempts AS (SELECT DISTINCT * EXCLUDE (club) FROM credited)
{build_leaderboards_query("club_attempts", "player_attempts", "attempts")}"""

WEEKLY_TEAM_LEADERBOARDS = f"""
WITH {LABELLED_CTE},
totals AS (SELECT {WEEK_EXPR} AS week, class, club, count(*) AS frames FROM labelled GROUP BY ALL)
SELECT week, class,
    row_number() OVER (
        PARTITION BY week, class ORDER BY frames DESC, club NULLS LAST
    )::INTEGER AS place,
    club, frames
FROM totals QUALIFY place <= 3"""

PLAYER_TOTALS = f"""
SELECT player_id, bool_or(players.player_id IS NOT NULL) AS is_listed,
    any_value(display_name) AS display_name, any_value(roster_position) AS roster_position,
    count(*) FILTER ({CLASS_EXPR} = 1) AS made,
    count(*) FILTER ({CLASS_EXPR} = 0) AS missed,
    count(*) FILTER (assist = 1) AS assists,
    count(*) FILTER (forced_fumble = 1) AS forced_fumbles,
    made / nullif(made + missed, 0) AS success_rate
FROM players FULL JOIN (SELECT DISTINCT * FROM tackles) USING (player_id)
GROUP BY 1"""
