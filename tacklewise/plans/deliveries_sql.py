"""DuckDB reference queries for the ``deliveries`` jobs."""

from tacklewise.plans.examples_sql import (
    DECIMAL_PATTERN,
    EXAMPLES_CTE,
    STORED_FEATURES,
    WEEK_EXPR,
    parse_number,
)
from tacklewise.sources.schemas import FIELDS, with_numeric_types

RECORDS_CTE = r"""
split_lines AS (
    SELECT *,
        CASE WHEN regexp_matches(file_name, '(^|/)tracking_week_[0-9]{1,2}\.csv$') THEN 'tracking'
            ELSE nullif(regexp_extract(file_name, '(^|/)(games|plays|tackles)\.csv$', 2), '')
        END AS table_name,
        [
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM csv_lines
),
judged AS (
    SELECT *, coalesce(
        len(fields) = MAP {'games': 9, 'plays': 35, 'tackles': 7, 'tracking': 17}[table_name]
            AND regexp_full_match(fields[1], ' *[+-]?[0-9]+ *')
            AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL,
        false
    ) AS is_record
    FROM split_lines
)"""


def _cast_field_sql(field_expr: str, type_name: str) -> str:
    if type_name == "double":
        return parse_number(field_expr)
    if type_name == "string":
        return f"nullif(nullif({field_expr}, 'NA'), '')"
    if type_name == "timestamp_ntz":
        return (
            f"try_strptime({field_expr}, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])"
        )
    is_integer = f"regexp_full_match({field_expr}, ' *[+-]?[0-9]+ *')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({field_expr} AS {type_name}) END"


def build_records_query(table: str, *leading_columns: str) -> str:
    """Build a query on ``RECORDS_CTE`` for ``leading_columns``, then the table's typed fields."""
    field_exprs = [
        f"{_cast_field_sql(f'fields[{position}]', type_name)} AS {name}"
        for position, (name, type_name) in enumerate(
            with_numeric_types(FIELDS[table]).items(), start=1
        )
    ]
    select_list = ", ".join([*leading_columns, *field_exprs])
    return (
        f"SELECT {select_list} FROM judged WHERE is_record AND table_name = '{table}'"
    )


TRACKING_RECORDS = f"""
WITH {RECORDS_CTE} {build_records_query("tracking", "file_name", "line_no", f"{WEEK_EXPR} AS week")}"""

PLAY_RECORDS = (
    f"WITH {RECORDS_CTE} {build_records_query('plays', 'file_name', 'line_no')}"
)

GAME_RECORDS = (
    f"WITH {RECORDS_CTE} {build_records_query('games', 'file_name', 'line_no')}"
)

TACKLE_RECORDS = (
    f"WITH {RECORDS_CTE} {build_records_query('tackles', 'file_name', 'line_no')}"
)

DELIVERED_MODELLING_TABLE = f"""
WITH {RECORDS_CTE},
tracking AS ({build_records_query("tracking")}),
plays AS ({build_records_query("plays")}),
tackles AS ({build_records_query("tackles")}),
{EXAMPLES_CTE}
SELECT {STORED_FEATURES}, class FROM examples"""

LINE_COUNTS_BY_FILE = f"""
WITH {RECORDS_CTE},
kinds AS (
    SELECT file_name, table_name, CASE
        WHEN starts_with(line_text, 'game_id,') THEN 'header'
        WHEN regexp_full_match(line_text, ' *') THEN 'blank'
        WHEN is_record THEN 'record'
        ELSE 'rejected' END AS kind
    FROM judged
)
SELECT file_name, table_name, CASE WHEN table_name = 'tracking' THEN {WEEK_EXPR} END AS week,
    count(*) AS line_count,
    count(*) FILTER (kind = 'header') AS header_lines,
    count(*) FILTER (kind = 'blank') AS blank_lines,
    count(*) FILTER (kind = 'record') AS records,
    count(*) FILTER (kind = 'rejected') AS rejected_lines
FROM kinds GROUP BY file_name, table_name"""


def _infer_type_sql(predicate: str) -> str:
    return f"""CASE
        WHEN bool_and(regexp_full_match(value, '-?[0-9]{{1,18}}')) FILTER ({predicate}) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, 'NaN|{DECIMAL_PATTERN}')) FILTER ({predicate}) THEN 'double'
        ELSE 'string' END"""


INFERRED_COLUMN_TYPES = f"""
WITH {RECORDS_CTE},
cells AS (
    SELECT file_name, unnest(range(1, len(fields) + 1))::INTEGER AS column_no,
        unnest(MAP { {table: list(names) for table, names in FIELDS.items()} }[table_name])
            AS column_name,
        unnest(fields) AS value
    FROM judged WHERE is_record
)
SELECT file_name, column_no, column_name,
    {_infer_type_sql("value <> ''")} AS raw_type,
    {_infer_type_sql("value NOT IN ('', 'NA')")} AS clean_type,
    count(*) FILTER (value = 'NA') AS na_values
FROM cells GROUP BY file_name, column_no, column_name"""
