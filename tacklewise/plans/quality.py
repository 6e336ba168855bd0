"""Data quality checks on the source tables, to be reviewed before merging."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, lit

from tacklewise.functions.football import file_week
from tacklewise.functions.parsing import finite, number
from tacklewise.operators.joins import add_match_flag, build_join_prefilter, union_all
from tacklewise.operators.ranking import top_n_per_group
from tacklewise.operators.repeats import ROW_COUNT_COLUMN, deduplicate_with_counts
from tacklewise.operators.statistics import compute_key_stats
from tacklewise.session import map_concurrently
from tacklewise.sources.schemas import (
    ATTEMPT_KEY,
    FRAME_KEY,
    KEYS,
    NUMERIC_STRING_COLUMNS,
)
from tacklewise.sources.tables import SOURCE_TABLES, read_table, read_tables

PREVIEW_ROWS = 20


def nullify_missing_values(dtypes: Iterable[tuple[str, str]]) -> dict[str, Column]:
    """Return an expression for each column that replaces missing values with null.

    In double and numeric string columns, anything other than a finite number is missing. In other
    string columns, 'NA' and the empty string are valid values.
    """

    def null_if_missing(name: str, dtype: str) -> Column:
        if dtype == "double":
            return finite(name)
        return number(name) if name in NUMERIC_STRING_COLUMNS else expr(f"`{name}`")

    return {name: null_if_missing(name, dtype) for name, dtype in dtypes}


def source_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each source's row, column and key counts. Surplus rows cause join fan-out."""

    def profile_table(table_name: str) -> DataFrame:
        df = read_table(spark, source_dir, table_name, as_stored=True)
        return compute_key_stats(df, KEYS[table_name]).selectExpr(
            f"'{table_name}' AS table_name",
            "row_count",
            f"{len(df.columns)} AS column_count",
            "distinct_keys",
            "row_count - distinct_keys AS surplus_rows",
            "null_key_rows",
        )

    return union_all(map_concurrently(spark, profile_table, SOURCE_TABLES))


def missing_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the missing values in every source column, using one scan per table."""

    def profile_table(table_name: str) -> DataFrame:
        df = read_table(spark, source_dir, table_name, as_stored=True)
        non_null_count_exprs = ", ".join(
            f"'{name}', count(`{name}`)" for name in df.columns
        )
        return (
            df.withColumns(nullify_missing_values(df.dtypes))
            .selectExpr(
                "count(*) AS row_count", f"map({non_null_count_exprs}) AS present"
            )
            .selectExpr("row_count", "explode(present) AS (column_name, present)")
            .withColumn("table_name", lit(table_name))
        )

    return union_all(map_concurrently(spark, profile_table, SOURCE_TABLES)).selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "row_count - present AS missing_rows",
        "try_divide(row_count - present, row_count) AS missing_share",
    )


def tracking_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first twenty tracking rows in key order without a full table sort.

    A scan of ``game_id`` alone finds its upper bound for these rows. Predicate pushdown then limits
    the read of the other columns to the parts of the table that contain those games.
    """
    columns = [*FRAME_KEY, "club", "play_direction", "dis", "o", "dir", "file_name"]
    tracking = read_table(spark, source_dir, "tracking").selectExpr(*columns)
    first_game_ids = tracking.select("game_id").orderBy("game_id").limit(PREVIEW_ROWS)
    [max_game_id] = first_game_ids.agg(F.max("game_id")).first()
    order_by = [asc_nulls_last(column) for column in FRAME_KEY]
    preview_df = top_n_per_group(
        tracking.filter(col("game_id") <= max_game_id), order_by, PREVIEW_ROWS
    )
    return preview_df.selectExpr("place", *columns)


def week_label_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare tracking file weeks with game weeks to find misnamed files and late-arriving rows."""
    tracking, games = read_tables(spark, source_dir, "tracking", "games")
    game_weeks = games.selectExpr("game_id", "week AS game_week", "true AS is_known")
    status_expr = """CASE
        WHEN is_known IS NULL THEN 'no_game'
        WHEN file_week = game_week THEN 'match'
        WHEN file_week > game_week THEN 'late'
        WHEN file_week < game_week THEN 'early'
        ELSE 'no_week' END"""
    return (
        tracking.groupBy("game_id", "file_name")
        .agg(expr("count(*) AS row_count"))
        .withColumn("file_week", file_week())
        .join(game_weeks, "game_id", "left")
        .selectExpr(
            "game_id",
            "file_name",
            "file_week",
            "game_week",
            "row_count",
            f"{status_expr} AS status",
        )
    )


def unmatched_tackles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the tackle records that lack a matching tracking row, play, game or player."""
    tracking, games, plays, players, tackles = read_tables(
        spark, source_dir, *SOURCE_TABLES
    )
    reference_tables = {
        "has_tracking": (
            build_join_prefilter(tackles, ATTEMPT_KEY, "player_id")(tracking),
            ATTEMPT_KEY,
        ),
        "has_play": (plays, KEYS["plays"]),
        "has_game": (games, KEYS["games"]),
        "has_player": (players, KEYS["players"]),
    }
    distinct_tackles = deduplicate_with_counts(tackles.selectExpr(*ATTEMPT_KEY))
    for flag, (reference_df, join_key) in reference_tables.items():
        distinct_tackles = add_match_flag(
            distinct_tackles, reference_df, join_key, flag
        )
    unmatched_df = distinct_tackles.filter(f"NOT ({' AND '.join(reference_tables)})")
    return unmatched_df.selectExpr(*ATTEMPT_KEY, *reference_tables, ROW_COUNT_COLUMN)
