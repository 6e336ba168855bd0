"""DuckDB SQL equivalents of the ``imputation`` jobs that have exactly defined results."""

from tacklewise.plans.examples_sql import (
    EXAMPLES_CTE,
    ID_COLUMNS,
    cells,
    finite_or_null,
    parse_number,
)


def _build_imputation_query(
    relation: str, id_columns: str, columns: list[str], fill_query: str
) -> str:
    """Build a query imputing each column with the scalar ``fill_query`` (``{0}`` is the column)."""
    imputed_exprs = [
        f"coalesce({name}, ({fill_query.format(name)})) AS {name}" for name in columns
    ]
    imputed_flags = [
        f"(t.{name} IS NULL AND ({fill_query.format(name)}) IS NOT NULL)::INT"
        for name in columns
    ]
    select_list = f"{id_columns}, {', '.join(imputed_exprs)}, {' + '.join(imputed_flags)} AS filled_values"
    return f"SELECT {select_list} FROM {relation} t"


MOVEMENT_CTE = f"""
WITH movement AS (
    SELECT {ID_COLUMNS}, {finite_or_null("dis")} AS dis, {parse_number("o")} AS o, {parse_number("dir")} AS dir FROM tracking
)"""

MEAN_IMPUTED_FRAMES = MOVEMENT_CTE + _build_imputation_query(
    "movement", ID_COLUMNS, ["dis", "o", "dir"], "SELECT avg({0}) FROM movement"
)

MEDIAN_IMPUTED_FRAMES = MOVEMENT_CTE + _build_imputation_query(
    "movement", ID_COLUMNS, ["dis", "o", "dir"], "SELECT median({0}) FROM movement"
)

MODE_IMPUTED_PLAYS = f"""
WITH situations AS (
    SELECT * REPLACE ({parse_number("defenders_in_the_box")} AS defenders_in_the_box) FROM plays
)""" + _build_imputation_query(
    "situations",
    "game_id, play_id",
    ["quarter", "down", "yards_to_go", "defenders_in_the_box"],
    "SELECT {0} FROM situations WHERE {0} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1",
)

MEDIAN_IMPUTED_FEATURES = f"""
WITH {EXAMPLES_CTE}, {cells("candidates")},
survivors AS (
    SELECT feature, median(value) AS fill FROM cells GROUP BY feature
    HAVING (count(*) - count(value)) * 5 <= count(*) * 3 AND (
        count(DISTINCT value) > 1
        OR feature IN ('play_direction', 'o', 'dir', 'pass_length', 'defenders_in_the_box')
    )
)
SELECT {ID_COLUMNS}, class, list(feature ORDER BY feature_no) AS feature_names,
    list(coalesce(value, fill) ORDER BY feature_no) AS features
FROM cells JOIN survivors USING (feature) GROUP BY row_no, {ID_COLUMNS}, class"""
