"""DuckDB SQL for the expected leaderboards after the stream has processed all input."""

from tacklewise.plans.examples_sql import LABELLED_CTE
from tacklewise.plans.leaderboards_sql import build_leaderboards_query

TRACKED_FRAME_LEADERBOARDS = (
    f"WITH {LABELLED_CTE} {build_leaderboards_query('labelled', 'labelled', 'frames')}"
)
