"""Read the source tables in a directory from Parquet or CSV.

A table is read from ``<name>.parquet``, which may be a file or a directory. If that is missing, it
is read from CSV files with headers: ``tracking_week_N.csv``, ``games.csv``, ``plays.csv``,
``players.csv`` and ``tackles.csv``, optionally compressed. Both formats yield the same schema.
"""

from pyspark.sql import DataFrame, SparkSession

from tacklewise.session import checkpoint, path_exists, create_report_df
from tacklewise.sources.csv_files import TableFiles, read_all_lines
from tacklewise.sources.csv_records import extract_table_lines, parse_records
from tacklewise.sources.schemas import COLUMNS, FIELDS, to_ddl, with_numeric_types

SOURCE_TABLES = tuple(FIELDS)


def read_table(
    spark: SparkSession, source_dir: str, table_name: str, as_stored: bool = False
) -> DataFrame:
    """Read a table. ``as_stored`` uses a Parquet table's stored schema instead of the declared one."""
    if is_parquet(spark, source_dir, table_name):
        reader = (
            spark.read if as_stored else spark.read.schema(to_ddl(COLUMNS[table_name]))
        )
        return reader.parquet(f"{source_dir}/{table_name}.parquet")
    if table_name == "csv_lines":
        return read_all_lines(spark, source_dir)
    return TableFiles.below(spark, source_dir, table_name).read()


def read_tables(
    spark: SparkSession, source_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables and return them in the requested order."""
    return [read_table(spark, source_dir, table_name) for table_name in table_names]


def read_unnumbered_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read ``csv_lines`` without ``line_no``, which would require an extra scan of CSV files."""
    if is_parquet(spark, source_dir, "csv_lines"):
        return read_table(spark, source_dir, "csv_lines").drop("line_no")
    return read_all_lines(spark, source_dir, numbered=False)


def read_delivered_lines(
    spark: SparkSession, source_dir: str, table_name: str, numbered: bool = True
) -> DataFrame:
    """Read a table's raw lines, split into fields, from ``csv_lines`` or its own CSV files."""
    if not is_parquet(spark, source_dir, "csv_lines"):
        return TableFiles.below(spark, source_dir, table_name).data_lines(numbered)
    lines = extract_table_lines(read_table(spark, source_dir, "csv_lines"), table_name)
    return lines if numbered else lines.drop("line_no")


def read_delivered_records(
    spark: SparkSession, source_dir: str, table_name: str, numbered: bool = False
) -> DataFrame:
    """Parse typed records from ``read_delivered_lines``, casting numeric strings to doubles."""
    lines = read_delivered_lines(spark, source_dir, table_name, numbered)
    return parse_records(lines, table_name, with_numeric_types(FIELDS[table_name]))


def read_rejects(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Return ``file_name`` and ``line_text`` of the malformed CSV lines that ``read_table`` skips."""
    if is_parquet(spark, source_dir, table_name):
        return create_report_df(spark, [], "file_name string, line_text string")
    return TableFiles.below(spark, source_dir, table_name).rejects()


def register_views(spark: SparkSession, source_dir: str) -> None:
    """Register each of the five source tables as a temporary view of the same name."""
    for table_name in SOURCE_TABLES:
        read_table(spark, source_dir, table_name).createOrReplaceTempView(table_name)


def read_static_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    """Read a table for a stream-static join. CSV input is checkpointed so it is parsed only once."""
    df = read_table(spark, source_dir, table_name)
    return df if is_parquet(spark, source_dir, table_name) else checkpoint(df)


def stream_table(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_parquet(spark, source_dir, table_name):
        # The file source requires a directory or a glob; a glob also matches a single file.
        return reader.schema(to_ddl(COLUMNS[table_name])).parquet(
            f"{source_dir}/{{{table_name}.parquet}}"
        )
    if table_name not in FIELDS:
        raise FileNotFoundError(
            f"{source_dir} holds no {table_name}.parquet to stream."
        )
    return TableFiles.below(spark, source_dir, table_name).stream(reader)


def is_parquet(spark: SparkSession, source_dir: str, table_name: str) -> bool:
    """Return whether ``read_table`` reads this table from Parquet rather than CSV."""
    return path_exists(spark, f"{source_dir}/{table_name}.parquet")
