"""Storage jobs: full and week-partitioned Parquet writes, and a lossless CSV round trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tacklewise.functions.football import file_week, is_file_in_weeks
from tacklewise.plans.examples import (
    EXAMPLE_SOURCES,
    STORED_COLUMNS,
    build_examples,
    with_week,
)
from tacklewise.plans.quality import source_table_profile
from tacklewise.session import map_concurrently
from tacklewise.sources.output import Output
from tacklewise.sources.schemas import FRAME_KEY, PLAY_KEY
from tacklewise.sources.tables import (
    SOURCE_TABLES,
    read_rejects,
    read_table,
    read_tables,
)

# The directory name that Spark reads as a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class WeeklyExamples:
    """The ``examples`` Parquet table, partitioned by week and loaded one partition at a time."""

    def __init__(
        self, spark: SparkSession, source_dir: str, output_dir: str | None = None
    ):
        self._tracking, plays, tackles = read_tables(
            spark, source_dir, *EXAMPLE_SOURCES
        )
        examples = build_examples(
            self._tracking, plays, tackles, ["file_name"], in_parts=True
        )
        self._examples = examples.selectExpr("file_name", *FRAME_KEY, *STORED_COLUMNS)
        self._output = Output(spark, output_dir).claim("load_week", "examples")

    def delivered_weeks(self) -> list[int | None]:
        """Return the tracking weeks in ascending order, with None for file names without a week."""
        file_names = self._tracking.select("file_name").distinct()
        weeks = [
            row.week
            for row in with_week(file_names).select("week").distinct().collect()
        ]
        return sorted(weeks, key=lambda week: (week is None, week))

    def load(self, week: int | None) -> None:
        """Overwrite one week's partition, even if the week no longer has examples.

        Other partitions are untouched, so the load is idempotent and safe to retry if interrupted.
        """
        if week is None:
            week_filter = file_week().isNull()
            partition = NULL_PARTITION
        else:
            week_filter = is_file_in_weeks([week])
            partition = week
        week_df = self._examples.filter(week_filter).drop("file_name")
        self._output.write_parquet(week_df, f"examples/week={partition}")

    def read(self) -> DataFrame:
        """Read all week partitions."""
        template_df = self._examples.selectExpr(
            "int(NULL) AS week", "* EXCEPT (file_name)"
        )
        return self._output.read_parquet("examples", template_df.schema).selectExpr(
            *template_df.columns
        )


def load_week(
    spark: SparkSession,
    source_dir: str,
    week: int | None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load or reload one week into the ``examples`` table and return the full table."""
    table = WeeklyExamples(spark, source_dir, output_dir)
    table.load(week)
    return table.read()


def incremental_week_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``examples`` week by week, then reload the first week to simulate a correction."""
    table = WeeklyExamples(spark, source_dir, output_dir)
    weeks = table.delivered_weeks() or [None]
    for week in [*weeks, weeks[0]]:
        table.load(week)
    return table.read()


def weekly_tracking_store(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write tracking to the partitioned Parquet table ``tracking_by_week`` and summarise each week.

    Rows are written without a shuffle. Repartitioning by week first would send a ninth of the
    data to a single task.
    """
    tracking = with_week(read_table(spark, source_dir, "tracking"))
    output = Output(spark, output_dir).claim(
        "weekly_tracking_store", "tracking_by_week"
    )
    stored_df = output.save_parquet(tracking, "tracking_by_week", partition_by="week")
    play_stats = stored_df.groupBy("week", *PLAY_KEY).agg(
        expr("count(*) AS row_count"),
        expr("count_if(player_id IS NULL) AS ball_rows"),
        expr("min(frame_time) AS first_time"),
        expr("max(frame_time) AS last_time"),
    )
    return play_stats.groupBy("week").agg(
        expr("sum(row_count) AS row_count"),
        expr("count(DISTINCT game_id) AS game_count"),
        expr("count(*) AS play_count"),
        expr("sum(ball_rows) AS ball_rows"),
        expr("min(first_time) AS first_time"),
        expr("max(last_time) AS last_time"),
    )


def store_sources(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five source tables as Parquet to ``sources``, for use as any job's ``source_dir``.

    Recommended as a one-off conversion of CSV input. Malformed lines go to ``rejected_lines``.
    Returns a profile of the written tables.
    """
    tables = dict(zip(SOURCE_TABLES, read_tables(spark, source_dir, *SOURCE_TABLES)))
    output = Output(spark, output_dir).claim(
        "store_sources", "sources", "rejected_lines"
    )

    def write_table(table: str) -> None:
        output.write_parquet(tables[table], f"sources/{table}.parquet")
        rejects = read_rejects(spark, source_dir, table)
        output.write_parquet(rejects, f"rejected_lines/table_name={table}")

    map_concurrently(spark, write_table, SOURCE_TABLES)
    return source_table_profile(spark, output.path("sources"))


def plays_csv_roundtrip(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``plays`` CSV dataset, read it back as strings and cast to the original types."""
    plays = read_table(spark, source_dir, "plays")
    output = Output(spark, output_dir).claim("plays_csv_roundtrip", "plays")
    output.write_csv(plays, "plays")
    return output.read_csv_as_text("plays", plays.columns).selectExpr(
        *[f"CAST({name} AS {type_name}) AS {name}" for name, type_name in plays.dtypes]
    )
