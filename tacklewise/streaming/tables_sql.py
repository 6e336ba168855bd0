"""DuckDB SQL for the expected table contents after the streams have processed all input."""

from tacklewise.plans.examples_sql import EXAMPLES_CTE, ID_COLUMNS, STORED_FEATURES

EXAMPLES_WITH_IDS = (
    f"WITH {EXAMPLES_CTE} SELECT {ID_COLUMNS}, {STORED_FEATURES}, class FROM examples"
)
