"""Validate and ingest raw CSV files.

These jobs read the ``csv_lines`` table (file name, line number and line text), falling back to
the CSV files themselves.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    trim,
    when,
)

from tacklewise.functions.football import file_week
from tacklewise.functions.parsing import DECIMAL_PATTERN, full_match_sql
from tacklewise.plans.examples import (
    EXAMPLE_SOURCES,
    STORED_COLUMNS,
    build_examples,
    with_week,
)
from tacklewise.sources.csv_records import (
    FILE_NAME_PATTERNS,
    lookup_by_table,
    extract_table_records,
    is_table_file,
    is_header,
    is_record,
    split_lines,
    cast_fields,
)
from tacklewise.sources.output import Output
from tacklewise.sources.schemas import FIELDS, with_numeric_types
from tacklewise.sources.tables import (
    read_delivered_lines,
    read_delivered_records,
    read_unnumbered_lines,
)

# Ordered from narrowest to widest. A column gets the widest type required by any of its values.
INFERRED_TYPES = ["bigint", "double", "string"]

WEEKLY_COLUMNS = ["file_name", "line_no", "week", *FIELDS["tracking"]]


def weekly_tracking_records(lines_df: DataFrame) -> DataFrame:
    """Parse raw CSV lines into typed tracking records with file name, line number and week."""
    return with_week(extract_table_records(lines_df, "tracking")).selectExpr(
        *WEEKLY_COLUMNS
    )


def weekly_tracking_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all weekly tracking files into one typed table and quarantine malformed lines.

    To parse and write each line only once, both tables are partitions of a single dataset:
    ``weekly/table=tracking`` and ``weekly/table=quarantine``. ``line_text`` is populated only for
    quarantined rows.
    """
    lines_df = read_delivered_lines(spark, source_dir, "tracking").filter(~is_header())
    output = Output(spark, output_dir).claim("weekly_tracking_ingest", "weekly")
    classified_df = lines_df.withColumn("is_record", is_record("tracking")).selectExpr(
        "file_name",
        "line_no",
        "IF(is_record, fields, NULL) AS fields",
        "IF(is_record, NULL, line_text) AS line_text",
        "IF(is_record, 'tracking', 'quarantine') AS table",
    )
    typed_columns = cast_fields("tracking", with_numeric_types(FIELDS["tracking"]))
    parsed_df = with_week(classified_df.withColumns(typed_columns).drop("fields"))
    saved_df = output.save_parquet(parsed_df, "weekly", partition_by="table")
    return saved_df.filter("table = 'tracking'").selectExpr(*WEEKLY_COLUMNS)


def plays_file_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the plays files into the ``plays`` table, handling quoted fields and 'NA' values."""
    return _ingest(spark, source_dir, output_dir, "plays")


def games_file_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the games files into the ``games`` table."""
    return _ingest(spark, source_dir, output_dir, "games")


def tackles_file_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the tackles files into the ``tackles`` table."""
    return _ingest(spark, source_dir, output_dir, "tackles")


def cleaned_frames_from_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the modelling table from raw CSV input and save it as the ``cleaned`` CSV dataset."""
    source_dfs = [
        read_delivered_records(spark, source_dir, table) for table in EXAMPLE_SOURCES
    ]
    output = Output(spark, output_dir).claim("cleaned_frames_from_csv", "cleaned")
    examples_df = build_examples(*[df.drop("file_name") for df in source_dfs])
    return output.save_csv(examples_df.selectExpr(*STORED_COLUMNS), "cleaned")


def csv_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each CSV file to its table and count its header, blank, valid and rejected lines."""
    lines_df = split_lines(read_unnumbered_lines(spark, source_dir))
    counts_df = lines_df.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(is_header()).alias("header_lines"),
        count_if(trim("line_text") == "").alias("blank_lines"),
        count_if(is_record()).alias("records"),
    )
    return counts_df.select(
        "file_name",
        lookup_by_table({table: table for table in FILE_NAME_PATTERNS}).alias(
            "table_name"
        ),
        when(is_table_file("tracking"), file_week()).alias("week"),
        *counts_df.columns[1:],
        expr("line_count - header_lines - blank_lines - records AS rejected_lines"),
    )


def csv_schema_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer each CSV file's column types from all its records, with and without 'NA' as null.

    Where ``raw_type`` and ``clean_type`` differ, a reader that does not treat 'NA' as null would
    infer a numeric column as a string.
    """
    records_df = split_lines(read_unnumbered_lines(spark, source_dir)).filter(
        is_record()
    )
    type_index_expr = f"""CASE
        WHEN value IN ('', 'NA') THEN NULL
        WHEN NOT contains(value, '.') AND {full_match_sql("value", "-?[0-9]{1,18}+")} THEN 0
        WHEN {full_match_sql("value", f"{DECIMAL_PATTERN}|NaN")} THEN 1
        ELSE 2 END"""
    column_stats_df = (
        records_df.selectExpr("file_name", "posexplode(fields) AS (position, value)")
        .groupBy("file_name", "position")
        .agg(
            expr(f"max({type_index_expr}) AS type_no"),
            expr("count_if(value = 'NA') AS na_values"),
        )
    )
    column_names = lookup_by_table(
        {table: list(fields) for table, fields in FIELDS.items()}
    )
    clean_type = coalesce(get(lit(INFERRED_TYPES), "type_no"), lit("string"))
    return column_stats_df.select(
        "file_name",
        (col("position") + 1).alias("column_no"),
        get(column_names, "position").alias("column_name"),
        when(col("na_values") > 0, "string").otherwise(clean_type).alias("raw_type"),
        clean_type.alias("clean_type"),
        "na_values",
    )


def _ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None, table: str
) -> DataFrame:
    records_df = read_delivered_records(spark, source_dir, table, numbered=True)
    output = Output(spark, output_dir).claim(f"{table}_file_ingest", table)
    return output.save_parquet(records_df, table)
