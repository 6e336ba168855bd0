"""Read source tables from plain or compressed CSV files, given a directory or a file list.

Each file's header maps fields to columns, and the declared schemas provide the types. All files
of a table are read in a single scan, in splits, without shuffling the raw text.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    raise_error,
    size,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tacklewise.session import (
    map_concurrently,
    path_exists,
    create_report_df,
    get_size_bytes,
)
from tacklewise.sources.csv_headers import HeaderLayout, UnfitFileError, read_layout
from tacklewise.sources.csv_records import is_record, split_lines, parse_records
from tacklewise.sources.schemas import COLUMNS, FIELDS, with_numeric_types
from tacklewise.sources.text_lines import (
    select_numbered_lines,
    select_lines,
    rejoined_lines,
    rejoined_where_needed,
)

CSV_EXTENSIONS_GLOB = "{csv,csv.gz,csv.bz2}"
TRACKING_FILES_GLOB = "tracking_week_{[0-9],[0-9][0-9]}"

# Tables whose quoted fields may contain line breaks.
FREE_TEXT_TABLES = ("plays", "players")

GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")

# Files are identified by their path without the compression extension.
UNCOMPRESSED_PATH_EXPR = r"regexp_replace(file_path, r'\.(gz|bz2)\z', '')"


class NamedFile(NamedTuple):
    """An input file or directory of part files, with its table and, for tracking, its week."""

    path: str
    table: str
    week: int | None = None


class TableFiles:
    """The CSV files of one table. Reads headers eagerly and raises if any file is invalid."""

    def __init__(
        self, spark: SparkSession, table: str, paths: list[str], pattern: str = "*"
    ):
        self.spark = spark
        self.table = table
        self.paths = paths
        self.search = {"recursiveFileLookup": "true", "pathGlobFilter": pattern}
        listing = spark.read.format("binaryFile").options(**self.search).load(paths)
        files = dict(listing.select("_metadata.file_path", "path").collect())
        layouts = map_concurrently(
            spark, partial(read_layout, spark, table), files.values()
        )
        self.file_paths = list(files)
        self.by_layout: dict[HeaderLayout, list[str]] = defaultdict(list)
        for file_path, layout in zip(files, layouts, strict=True):
            self.by_layout[layout].append(file_path)

    @classmethod
    def below(cls, spark: SparkSession, source_dir: str, table: str) -> "TableFiles":
        """Recursively find the files in ``source_dir`` that match the table's naming convention."""
        name_glob = TRACKING_FILES_GLOB if table == "tracking" else table
        table_files = cls(
            spark, table, [source_dir], f"{name_glob}.{CSV_EXTENSIONS_GLOB}"
        )
        if not table_files.by_layout:
            raise FileNotFoundError(
                f"{source_dir} holds neither {table}.parquet nor CSV files for it."
            )
        return table_files

    def data_lines(self, numbered: bool = False) -> DataFrame:
        """Return all non-header lines, split into fields, with the file path as ``file_name``."""
        text_df = self.spark.read.options(**self.search).text(self.paths)
        return _with_file_name(
            self._prepared(
                select_numbered_lines(text_df) if numbered else select_lines(text_df)
            )
        )

    def rejoined_lines(self) -> DataFrame:
        """Like ``data_lines``, but keep ``file_path`` and return one row per multiline record."""

        def flag_records(lines: DataFrame) -> DataFrame:
            return (
                self._split(lines)
                .withColumn("is_record", is_record(self.table))
                .drop("fields")
            )

        text_df = self.spark.read.options(**self.search).text(self.paths, lineSep="\n")
        merge_multiline = (
            rejoined_lines if self.table in FREE_TEXT_TABLES else rejoined_where_needed
        )
        return self._prepared(merge_multiline(text_df, flag_records))

    def read(self) -> DataFrame:
        """Read all valid records with the table's declared schema."""
        return self._declared(self._usual_lines())

    def stream(self, reader: DataStreamReader) -> DataFrame:
        """Stream records from the files already present. Multiline records are not supported."""
        text_df = reader.options(**self.search).text(*self.paths)
        return self._declared(_with_file_name(self._prepared(select_lines(text_df))))

    def rejects(self) -> DataFrame:
        """Return ``file_name`` and ``line_text`` for non-header lines outside any valid record."""
        return self._usual_lines().filter(~is_record(self.table)).drop("fields")

    def _usual_lines(self) -> DataFrame:
        if self.table in FREE_TEXT_TABLES:
            return _with_file_name(self.rejoined_lines())
        return self.data_lines()

    def _prepared(self, lines: DataFrame) -> DataFrame:
        is_header = col("line_text").isin([layout.header for layout in self.by_layout])
        return self._split(lines.filter(~is_header))

    def _split(self, lines: DataFrame) -> DataFrame:
        """Add ``fields`` in schema order. Reordering leaves it empty on a field count mismatch."""
        if not lines.isStreaming and all(
            layout.is_as_declared for layout in self.by_layout
        ):
            return split_lines(lines)
        fields = _raise_late_file_error()
        for layout, file_paths in self.by_layout.items():
            reordered = array(
                *[get("fields", position) for position in layout.positions]
            )
            validated = when(size("fields") == layout.width, reordered).otherwise(
                array()
            )
            fields = when(col("file_path").isin(file_paths), validated).otherwise(
                fields
            )
        return split_lines(lines).withColumn("fields", explode(array(fields)))

    def _declared(self, lines: DataFrame) -> DataFrame:
        records = parse_records(lines, self.table, FIELDS[self.table])
        base_name = substring_index("file_name", "/", -1)
        return records.withColumn("file_name", base_name).selectExpr(
            *COLUMNS[self.table]
        )


def read_named_files(
    spark: SparkSession, files: Iterable[NamedFile]
) -> Mapping[str, DataFrame]:
    """Read the five tables from listed files, casting numeric strings and adding tracking's week.

    A missing or invalid file raises an error naming it. All tables support multiline records.
    Each table's files are read together, so additional weeks add no scans or stages.
    """
    paths = {table: defaultdict(list) for table in FIELDS}
    for path, table, week in files:
        if table not in FIELDS:
            raise UnfitFileError(
                f"{path} is listed for {table!r}, which is not a source table."
            )
        if not path_exists(spark, path):
            raise FileNotFoundError(f"{path} is listed for {table} but is not there.")
        if not get_size_bytes(spark, path):
            raise UnfitFileError(f"{path} is empty and so has no header.")
        paths[table][week].append(GLOB_CHARACTER.sub(r"\\\g<0>", path))

    def load_table(table: str) -> DataFrame:
        if table_paths := [
            path for week_paths in paths[table].values() for path in week_paths
        ]:
            table_files = TableFiles(spark, table, table_paths)
            weeks = _lookup_file_weeks(table_files, paths[table])
            lines = table_files.rejoined_lines().withColumn(
                "listed_week", explode(weeks)
            )
        else:
            lines = create_report_df(spark, [], "fields array<string>, listed_week int")
        records = parse_records(lines, table, with_numeric_types(FIELDS[table]))
        extra_columns = ["listed_week AS week"] if table == "tracking" else []
        return records.selectExpr(*FIELDS[table], *extra_columns)

    return dict(zip(FIELDS, map_concurrently(spark, load_table, FIELDS), strict=True))


def read_all_lines(
    spark: SparkSession, source_dir: str, numbered: bool = True
) -> DataFrame:
    """Read all lines of all CSV files without validation, with the file path as ``file_name``."""
    text_df = spark.read.text(
        source_dir, recursiveFileLookup=True, pathGlobFilter=f"*.{CSV_EXTENSIONS_GLOB}"
    )
    if not text_df.inputFiles():
        raise FileNotFoundError(
            f"{source_dir} holds neither csv_lines.parquet nor CSV files."
        )
    return _with_file_name(
        select_numbered_lines(text_df) if numbered else select_lines(text_df)
    )


def _lookup_file_weeks(
    table_files: TableFiles, paths_by_week: Mapping[int | None, list[str]]
) -> Column:
    """Map ``file_path`` to the weeks it is listed under, directly or via a parent directory."""
    reader = table_files.spark.read.options(**table_files.search)
    # Spark reports the same file as both file:/a and file:///a, so compare parsed URLs.
    weeks_by_url = {}
    for week, paths in paths_by_week.items():
        for url in reader.text(paths).inputFiles():
            weeks_by_url.setdefault(urlsplit(url), []).append(week)
    files_by_weeks = defaultdict(list)
    for file_path in table_files.file_paths:
        files_by_weeks[tuple(weeks_by_url[urlsplit(file_path)])].append(file_path)
    cases = [
        when(col("file_path").isin(file_paths), lit(list(weeks)).cast("array<int>"))
        for weeks, file_paths in files_by_weeks.items()
    ]
    return coalesce(*cases, _raise_late_file_error().cast("array<int>"))


def _raise_late_file_error() -> Column:
    return raise_error(concat("file_path", lit(" came during this run. Run it again.")))


def _with_file_name(lines: DataFrame) -> DataFrame:
    file_name_expr = (
        f"IF(endswith(file_path, '.csv'), file_path, {UNCOMPRESSED_PATH_EXPR})"
    )
    return lines.selectExpr(f"{file_name_expr} AS file_name", "* EXCEPT (file_path)")
