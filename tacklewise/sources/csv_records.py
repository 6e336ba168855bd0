"""Parse raw CSV lines into typed records, in batch or streaming mode.

A line is a valid record if it has its table's field count and an integer first field. Headers,
blank lines and malformed lines fail this check regardless of position, so each line is validated
independently and a file of any size can be split across tasks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract_all,
    size,
    split,
    when,
)

from tacklewise.functions.parsing import full_match_sql, parse_csv_field
from tacklewise.sources.schemas import FIELDS, with_numeric_types

# File name patterns for the tables ingested from CSV deliveries.
FILE_NAME_PATTERNS = {
    "tracking": r"tracking_week_[0-9]{1,2}\.csv",
    "games": r"games\.csv",
    "plays": r"plays\.csv",
    "tackles": r"tackles\.csv",
}

# Match a comma and capture the next field: the text between its quotes, or up to the next comma.
QUOTED_TEXT_PATTERN = r'(?<=")(?:[^"]++|"")*+(?=",|"?\z)'
UNQUOTED_TEXT_PATTERN = r"(?<=,)[^,]*+"
FIELD_PATTERN = rf',"?({QUOTED_TEXT_PATTERN}|{UNQUOTED_TEXT_PATTERN})'


def is_table_file(table: str) -> Column:
    """Return whether the base name of ``file_name`` matches the file pattern for ``table``.

    The substring predicate is pushed down to the scan, which can then skip other tables' lines.
    """
    matches_pattern = full_match_sql(
        "substring_index(file_name, '/', -1)", FILE_NAME_PATTERNS[table]
    )
    return expr(f"contains(file_name, '{table}') AND {matches_pattern}")


def lookup_by_table(values: Mapping[str, object]) -> Column:
    """Return the value for the table that ``file_name`` belongs to, or null if none matches."""
    return coalesce(
        *[
            when(is_table_file(table), lit(values[table]))
            for table in FILE_NAME_PATTERNS
        ]
    )


def is_header() -> Column:
    """Return whether ``line_text`` is a header, including one repeated mid-file."""
    return col("line_text").startswith("game_id,")


def split_lines(lines: DataFrame) -> DataFrame:
    """Split ``line_text`` into a ``fields`` array, leaving escaped quotes doubled.

    Unlike ``from_csv``, this needs no schema and uses a plain comma split for lines without quotes.
    """
    line = col("line_text")
    regex_fields = regexp_extract_all(concat(lit(","), line), lit(FIELD_PATTERN))
    fields = when(line.contains('"'), regex_fields).otherwise(split(line, ","))
    # explode evaluates the split once; a projection would be inlined into every downstream filter.
    return lines.withColumn("fields", explode(array(fields)))


def is_record(table: str | None = None) -> Column:
    """Return whether a split line is a valid record of ``table`` (default: its file's table)."""
    field_counts = {name: len(fields) for name, fields in FIELDS.items()}
    field_count_matches = size("fields") == (
        field_counts[table] if table else lookup_by_table(field_counts)
    )
    return field_count_matches & parse_csv_field("get(fields, 0)", "bigint").isNotNull()


def cast_fields(table: str, column_types: Mapping[str, str]) -> dict[str, Column]:
    """Map each column of ``table`` to its ``fields`` element, cast as in ``column_types``."""

    def cast_field(position: int, name: str) -> Column:
        field_expr = f"get(fields, {position})"
        if column_types[name] == "string":
            field_expr = f"""replace({field_expr}, '""', '"')"""
        return parse_csv_field(field_expr, column_types[name])

    return {
        name: cast_field(position, name) for position, name in enumerate(FIELDS[table])
    }


def parse_records(
    lines: DataFrame, table: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Filter split lines to valid ``table`` records and cast their fields to ``column_types``."""
    records = lines.filter(is_record(table))
    return records.withColumns(cast_fields(table, column_types)).drop(
        "line_text", "fields"
    )


def extract_table_lines(lines: DataFrame, table: str) -> DataFrame:
    """Filter multi-table input to the lines of ``table`` and split them into fields."""
    return split_lines(lines.filter(is_table_file(table)))


def extract_table_records(lines: DataFrame, table: str) -> DataFrame:
    """Parse typed ``table`` records from multi-table input, keeping file name and line number."""
    return parse_records(
        extract_table_lines(lines, table), table, with_numeric_types(FIELDS[table])
    )
