"""Jobs that transform the source tables into labelled frames and the modelling table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tacklewise.functions import football
from tacklewise.operators.blocks import left_join_in_blocks
from tacklewise.operators.imputation import is_sparse
from tacklewise.operators.statistics import (
    collect_column_summaries,
    select_columns_by_variance,
)
from tacklewise.plans.examples import (
    EXAMPLE_SOURCES,
    FEATURES,
    LABEL,
    STORED_COLUMNS,
    STORED_FEATURES,
    cast_to_numeric,
    build_examples,
    join_frames_to_credits,
    label_frames,
    read_examples,
    with_week,
)
from tacklewise.plans.merging import Sources, compute_join_cardinalities, stage_counts
from tacklewise.plans.quality import nullify_missing_values
from tacklewise.session import (
    checkpoint,
    checkpoint_evenly,
    create_report_df,
    run_concurrently,
)
from tacklewise.sources.output import Output
from tacklewise.sources.schemas import FRAME_KEY, PLAY_KEY
from tacklewise.sources.tables import is_parquet, read_table, read_tables

# Columns kept in the modelling table even if they have zero variance.
VARIANCE_EXEMPT_COLUMNS = (
    LABEL,
    "play_direction",
    "o",
    "dir",
    "pass_length",
    "defenders_in_the_box",
)


def parse_player_attributes(players: DataFrame) -> DataFrame:
    """Parse each player's metric height and weight, birth year and age; null if malformed."""
    attribute_exprs = {
        "height_cm": football.height_cm(),
        "weight_kg": football.weight_kg(),
        "birth_year": football.birth_year(),
        "age": football.age(),
    }
    return players.withColumns(attribute_exprs).selectExpr(
        "player_id", *attribute_exprs
    )


def cleaned_frames_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 18-column modelling table as ``cleaned`` and its row counts as ``stage_counts``."""
    sources = Sources.read(spark, source_dir)
    output = Output(spark, output_dir)
    output.claim("cleaned_frames_export", "cleaned", "stage_counts")
    examples_df = build_examples(sources.tracking, sources.plays, sources.tackles)
    cleaned_df, cardinalities_df = run_concurrently(
        spark,
        lambda: output.save_csv(examples_df.selectExpr(*STORED_COLUMNS), "cleaned"),
        lambda: checkpoint(compute_join_cardinalities(sources)),
    )
    output.write_csv(stage_counts(cardinalities_df, cleaned_df), "stage_counts")
    return cleaned_df


def enriched_frames_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the modelling table plus age, height, weight and game clock as ``enriched``."""
    extra_columns = ["age", "height_cm", "weight_kg", "clock_seconds"]
    tracking, plays, tackles, players = read_tables(
        spark, source_dir, *EXAMPLE_SOURCES, "players"
    )
    plays_with_clock_df = plays.withColumn("clock_seconds", football.clock_seconds())
    enriched_df = build_examples(
        tracking, plays_with_clock_df, tackles, ["clock_seconds"]
    ).join(parse_player_attributes(players), "player_id")
    output_df = enriched_df.dropna(subset=extra_columns).selectExpr(
        *STORED_FEATURES, *extra_columns, LABEL
    )
    output = Output(spark, output_dir).claim("enriched_frames_export", "enriched")
    return output.save_csv(output_df, "enriched")


def labelled_frames(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all frames of made or missed tackles with play context, without further filtering."""
    context_columns = ["quarter", "down", "yards_to_go", "play_nullified_by_penalty"]
    tracking, plays, tackles = read_tables(spark, source_dir, *EXAMPLE_SOURCES)
    frames_df = cast_to_numeric(
        with_week(label_frames(tracking, tackles)), ["o", "dir"]
    )
    return frames_df.join(plays, PLAY_KEY, "left").selectExpr(
        *FRAME_KEY, "week", "club", "dis", "o", "dir", *context_columns, LABEL
    )


def single_outcome_frames(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join frames to tackle credits, excluding credits flagged as both made and missed.

    Credits are also excluded if null flags make that check inconclusive.
    """
    tracking, tackles = read_tables(spark, source_dir, "tracking", "tackles")
    unambiguous_df = tackles.filter("NOT (tackle = 1 AND missed_tackle = 1)")
    return join_frames_to_credits(tracking, unambiguous_df).selectExpr(
        *FRAME_KEY, "club", "tackle", "missed_tackle"
    )


def player_body_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every tracking row with its player's height (cm), weight (kg), birth year and age."""
    tracking, players = read_tables(spark, source_dir, "tracking", "players")
    attributes_df = parse_player_attributes(players)
    return tracking.join(attributes_df, "player_id", "left").selectExpr(
        *FRAME_KEY, *attributes_df.columns[1:]
    )


def game_clock_seconds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each play's game clock into seconds remaining in the quarter."""
    plays = read_table(spark, source_dir, "plays").selectExpr(*PLAY_KEY, "game_clock")
    return plays.withColumn("clock_seconds", football.clock_seconds())


def drop_sparse_columns(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write tracking joined to plays as ``frames``, dropping columns that are over 60% missing.

    Returns each column's missing value count. Counts are computed before the wide join, weighting
    each play by its frame count, so the join runs once and only on the retained columns.
    """
    tracking, plays = read_tables(spark, source_dir, "tracking", "plays")
    play_columns = [column for column in plays.columns if column not in PLAY_KEY]
    tracking_counts_df = tracking.withColumns(
        nullify_missing_values(tracking.dtypes)
    ).selectExpr("count(*)", *[f"count({column})" for column in tracking.columns])
    play_counts_df = (
        plays.withColumns(nullify_missing_values(plays.dtypes))
        .selectExpr(
            *PLAY_KEY, *[f"{column} IS NOT NULL AS {column}" for column in play_columns]
        )
        .join(tracking.groupBy(*PLAY_KEY).agg(expr("count(*) AS frames")), PLAY_KEY)
        .selectExpr(
            *[f"coalesce(sum(IF({column}, frames, 0)), 0)" for column in play_columns]
        )
    )
    [(row_count, *tracking_counts)], [play_counts] = run_concurrently(
        spark, tracking_counts_df.collect, play_counts_df.collect
    )
    non_null_counts = zip(
        [*tracking.columns, *play_columns],
        [*tracking_counts, *play_counts],
        strict=True,
    )
    report_rows = [
        (name, row_count - n, is_sparse(row_count - n, row_count))
        for name, n in non_null_counts
    ]

    retained_columns = [name for name, _, is_dropped in report_rows if not is_dropped]
    if is_parquet(spark, source_dir, "tracking"):
        dropped_columns = [
            name
            for name, _, is_dropped in report_rows
            if is_dropped and name not in PLAY_KEY
        ]
        joined_df = left_join_in_blocks(
            tracking.drop(*dropped_columns), plays.drop(*dropped_columns), PLAY_KEY
        )
    else:
        joined_df = tracking.join(plays, PLAY_KEY, "left")
    output_df = joined_df.selectExpr(*retained_columns)
    output = Output(spark, output_dir).claim("drop_sparse_columns", "frames")
    output.write_parquet(output_df, "frames")
    schema = "column_name string, missing_rows bigint, is_dropped boolean"
    missing_share_expr = f"try_divide(missing_rows, {row_count}) AS missing_share"
    return create_report_df(spark, report_rows, schema).selectExpr(
        "column_name", "missing_rows", missing_share_expr, "is_dropped"
    )


def variance_threshold(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the modelling table as ``varying``, dropping non-exempt features with zero variance.

    Returns each column's variance.
    """
    examples_df = checkpoint_evenly(
        read_examples(spark, source_dir).selectExpr(*FEATURES, LABEL)
    )
    summaries = collect_column_summaries(examples_df, examples_df.columns)
    retained_columns = select_columns_by_variance(summaries, VARIANCE_EXEMPT_COLUMNS)
    output = Output(spark, output_dir).claim("variance_threshold", "varying")
    output.write_parquet(examples_df.selectExpr(*retained_columns), "varying")
    return create_report_df(
        spark,
        [
            (
                name,
                summary.variance,
                name in VARIANCE_EXEMPT_COLUMNS,
                name in retained_columns,
            )
            for name, summary in summaries.items()
        ],
        "column_name string, variance double, is_exempt boolean, is_kept boolean",
    )
