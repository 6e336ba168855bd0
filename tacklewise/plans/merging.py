"""Merge the five source tables and report row counts at each step.

The merge is four full outer joins: tracking with games on game and week; that result with plays;
players with tackles; and the two results on game, play and player. Null join keys never match, and
duplicate keys cause fan-out.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, struct, when

from tacklewise.functions.football import is_play_not_nullified, tackle_class
from tacklewise.operators.joins import (
    may_have_partner,
    multiply_by_match_count,
    union_all,
    anti_join,
)
from tacklewise.operators.repeats import ROW_COUNT_COLUMN, deduplicate_with_counts
from tacklewise.plans.examples import (
    FEATURES,
    LABEL,
    build_weighted_examples,
    with_week,
)
from tacklewise.session import checkpoint
from tacklewise.sources.schemas import ATTEMPT_KEY, FIELDS, PLAY_KEY
from tacklewise.sources.tables import SOURCE_TABLES, read_tables

GAME_WEEK_KEY = ["game_id", "week"]

# All distinct source columns. The label replaces the two outcome flags, and the display name from
# players is renamed to avoid a collision with the one from tracking.
MERGED_COLUMNS = [
    column
    for column in dict.fromkeys(name for fields in FIELDS.values() for name in fields)
    if column not in ("tackle", "missed_tackle")
] + ["player_display_name", LABEL]

# Non-feature columns that ``select_cleaning_columns`` retains for joins, filters and enrichment.
CONTEXT_COLUMNS = [
    "game_id",
    "play_id",
    "player_id",
    "week",
    "game_clock",
    "pre_penalty_play_result",
    "play_result",
    "play_nullified_by_penalty",
    "offense_formation",
    "pass_probability",
    "expected_points_added",
    "height",
    "weight",
    "birth_date",
    "roster_position",
]


@dataclass(frozen=True)
class Sources:
    """The five source tables."""

    tracking: DataFrame
    games: DataFrame
    plays: DataFrame
    players: DataFrame
    tackles: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "Sources":
        return cls(*read_tables(spark, source_dir, *SOURCE_TABLES))

    @cached_property
    def frame_counts(self) -> DataFrame:
        """Tracking row counts (``frames``) by player, play, club and week, computed in one scan.

        Players that cannot match a tackle record for the play are grouped under a null ID and club.
        """
        may_match_tackle = may_have_partner(self.tackles, ATTEMPT_KEY, "player_id")
        masked_columns = {
            name: when(may_match_tackle, col(name)) for name in ("player_id", "club")
        }
        keys = [*ATTEMPT_KEY, "club", "file_name"]
        counts_df = _aggregate_by(
            self.tracking.withColumns(masked_columns), keys, frames="count(*)"
        )
        return checkpoint(with_week(counts_df).drop("file_name"))


def merge(sources: Sources) -> DataFrame:
    """Join the sources into a wide table, preserving all rows and adding the label where defined.

    Spark can neither broadcast a full outer join nor split its skewed partitions. Instead, this
    aggregates all data for a play into one row, joins tracking to those rows once, and appends the
    source rows that match no frame.
    """
    games = sources.games
    plays = sources.plays
    tackles = sources.tackles
    players = sources.players.withColumnRenamed("display_name", "player_display_name")
    frame_counts = sources.frame_counts

    player_tackles = deduplicate_with_counts(tackles).join(players, "player_id", "left")
    non_key_columns = [
        column for column in player_tackles.columns if column not in ATTEMPT_KEY
    ]
    tackle_list = collect_list(
        struct(col("player_id").alias("credited_id"), *non_key_columns)
    )
    play_lookup = (
        deduplicate_with_counts(frame_counts.selectExpr(*PLAY_KEY, "week"))
        .drop(ROW_COUNT_COLUMN)
        .join(games, GAME_WEEK_KEY, "left")
        .join(plays, PLAY_KEY, "left")
        .join(
            player_tackles.groupBy(*PLAY_KEY).agg(tackle_list.alias("credits")),
            PLAY_KEY,
            "left",
        )
    )
    # Wrap the join key in a struct so that rows with a null week still match.
    join_key = struct(*PLAY_KEY, "week")
    frames = (
        with_week(sources.tracking)
        .withColumn("play", join_key)
        .join(
            play_lookup.withColumn("play", join_key).drop(*PLAY_KEY, "week"),
            "play",
            "left",
        )
        .selectExpr(
            "*", "inline_outer(filter(credits, each -> each.credited_id = player_id))"
        )
        .selectExpr("*", f"explode_outer(sequence(1, {ROW_COUNT_COLUMN}))")
    )
    unmatched_dfs = [
        anti_join(games, frame_counts, GAME_WEEK_KEY),
        anti_join(plays, frame_counts, PLAY_KEY),
        anti_join(tackles, frame_counts, ATTEMPT_KEY).join(
            players, "player_id", "left"
        ),
        anti_join(players, tackles, ["player_id"]),
    ]
    return (
        union_all([frames, *unmatched_dfs])
        .withColumn(LABEL, tackle_class())
        .selectExpr(*MERGED_COLUMNS)
    )


def select_cleaning_columns(merged_df: DataFrame) -> DataFrame:
    """Select the columns of the wide table that are needed for cleaning."""
    return merged_df.selectExpr(*CONTEXT_COLUMNS, *FEATURES, LABEL)


def compute_join_cardinalities(sources: Sources) -> DataFrame:
    """Return a single row of counts that determine the cardinality of each join in the merge.

    The merge itself is not run. Each side is counted by join key and the counts are joined
    one-to-one. The product of a key's counts is its row count in the actual join.
    """
    frame_counts = sources.frame_counts
    flagged_plays = sources.plays.withColumn("stands", is_play_not_nullified())
    play_counts = _aggregate_by(
        flagged_plays, PLAY_KEY, plays="count(*)", standing="count_if(stands)"
    )
    return _combine_counts(
        _count_game_matches(sources, frame_counts),
        _count_play_matches(sources, frame_counts, play_counts),
        _count_player_matches(sources),
        _count_credit_matches(sources, play_counts),
    )


# Matched, left-only and right-only row counts per join, in terms of ``compute_join_cardinalities``.
# An unmatched row has a null in every later join key, so it remains unmatched.
JOIN_CARDINALITIES = {
    "tracking_games": ("in_game", "no_game", "idle_games"),
    "with_plays": ("in_play", "no_play + idle_games", "idle_plays"),
    "players_tackles": ("listed", "idle_players", "unlisted"),
    "wide": (
        "credited",
        "in_play + no_play - with_credit + idle_games + idle_plays",
        "untracked + idle_players",
    ),
}


def stage_counts(
    cardinalities: DataFrame, examples: DataFrame, weight: str = "1L"
) -> DataFrame:
    """Derive row and column counts per cleaning stage from join cardinalities and final examples."""
    merged_count_expr = " + ".join(JOIN_CARDINALITIES["wide"])
    no_penalty_count_expr = "standing + standing_again"
    wide_df = cardinalities.sparkSession.sql(
        f"SELECT NULL AS {', NULL AS '.join(MERGED_COLUMNS)}"
    )
    narrowed_df = select_cleaning_columns(wide_df)
    recoded_df = narrowed_df.drop(*CONTEXT_COLUMNS)
    stages = [
        ("merged", merged_count_expr, len(wide_df.columns)),
        ("narrowed", merged_count_expr, len(narrowed_df.columns)),
        ("no_penalty", no_penalty_count_expr, len(narrowed_df.columns)),
        ("recoded", no_penalty_count_expr, len(recoded_df.columns)),
        ("complete", "complete", len(recoded_df.columns)),
    ]
    stack_args = ", ".join(
        f"{stage_no}, '{stage}', {row_count}, {column_count}"
        for stage_no, (stage, row_count, column_count) in enumerate(stages, start=1)
    )
    return _combine_counts(
        cardinalities, _aggregate_by(examples, [], complete=f"sum({weight})")
    ).selectExpr(
        f"stack({len(stages)}, {stack_args}) AS (stage_no, stage, row_count, column_count)"
    )


def merged_frames(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all five sources into one wide, labelled table, including unmatched rows."""
    return merge(Sources.read(spark, source_dir))


def join_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count matched, left-only and right-only rows for each of the four joins in the merge."""
    stack_args = ", ".join(
        f"'{name}', {', '.join(count_exprs)}"
        for name, count_exprs in JOIN_CARDINALITIES.items()
    )
    columns = "join_name, matched_rows, left_only_rows, right_only_rows"
    return (
        compute_join_cardinalities(Sources.read(spark, source_dir))
        .selectExpr(f"stack({len(JOIN_CARDINALITIES)}, {stack_args}) AS ({columns})")
        .selectExpr(
            "*", "matched_rows + left_only_rows + right_only_rows AS total_rows"
        )
    )


def cleaning_stage_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows and columns after each stage from the merged table to the modelling table."""
    sources = Sources.read(spark, source_dir)
    examples = build_weighted_examples(sources.tracking, sources.plays, sources.tackles)
    return stage_counts(compute_join_cardinalities(sources), examples, ROW_COUNT_COLUMN)


def _count_game_matches(sources: Sources, frames: DataFrame) -> DataFrame:
    """Count frames with and without a matching game and week, and games without frames."""
    frames = _aggregate_by(frames, GAME_WEEK_KEY, frames="sum(frames)")
    game_counts = _aggregate_by(sources.games, GAME_WEEK_KEY, games="count(*)")
    count_exprs = _match_count_exprs(
        "frames", "games", "in_game", "no_game", "idle_games"
    )
    return _aggregate_by(
        frames.join(game_counts, GAME_WEEK_KEY, "full"), [], **count_exprs
    )


def _count_play_matches(
    sources: Sources, frames: DataFrame, plays: DataFrame
) -> DataFrame:
    """Count frames with and without a play, plays without frames, and non-nullified play rows."""
    frames = multiply_by_match_count(frames, "frames", sources.games, GAME_WEEK_KEY)
    joined_df = _aggregate_by(frames, PLAY_KEY, frames="sum(frames)").join(
        plays, PLAY_KEY, "full"
    )
    count_exprs = _match_count_exprs(
        "frames", "plays", "in_play", "no_play", "idle_plays"
    )
    return _aggregate_by(
        joined_df, [], **count_exprs, standing="sum(standing * coalesce(frames, 1))"
    )


def _count_player_matches(sources: Sources) -> DataFrame:
    """Count tackle records with and without a matching player, and players without any record."""
    player_counts = _aggregate_by(sources.players, ["player_id"], players="count(*)")
    tackle_counts = _aggregate_by(sources.tackles, ["player_id"], credits="count(*)")
    count_exprs = _match_count_exprs(
        "players", "credits", "listed", "idle_players", "unlisted"
    )
    return _aggregate_by(
        player_counts.join(tackle_counts, "player_id", "full"), [], **count_exprs
    )


def _count_credit_matches(sources: Sources, plays: DataFrame) -> DataFrame:
    """Count frame-to-tackle matches and fan-out from duplicate tackles on non-nullified plays."""
    tackle_counts = _aggregate_by(sources.tackles, ATTEMPT_KEY, credits="count(*)")
    joined_df = tackle_counts.join(sources.frame_counts, ATTEMPT_KEY, "left")
    joined_df = multiply_by_match_count(
        joined_df, "frames", sources.games, GAME_WEEK_KEY
    )
    joined_df = multiply_by_match_count(
        joined_df, "credits", sources.players, ["player_id"]
    )
    return _aggregate_by(
        joined_df.join(plays, PLAY_KEY, "left"),
        [],
        credited="sum(frames * coalesce(plays, 1) * credits)",
        with_credit="sum(frames * coalesce(plays, 1))",
        untracked="sum(credits) FILTER (WHERE frames IS NULL)",
        standing_again="sum(frames * standing * (credits - 1))",
    )


def _aggregate_by(df: DataFrame, keys: list[str], **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregate expressions."""
    return df.groupBy(*keys).agg(
        *[expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()]
    )


def _match_count_exprs(
    left_column: str,
    right_column: str,
    matched_alias: str,
    left_only_alias: str,
    right_only_alias: str,
) -> dict:
    """Build matched, left-only and right-only aggregates over the count columns of a full join."""
    return {
        matched_alias: f"sum({left_column} * {right_column})",
        left_only_alias: f"sum({left_column}) FILTER (WHERE {right_column} IS NULL)",
        right_only_alias: f"sum({right_column}) FILTER (WHERE {left_column} IS NULL)",
    }


def _combine_counts(*count_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames of counts into one row, replacing null counts with 0."""
    combined_df = union_all(count_dfs)
    return combined_df.selectExpr(
        *[f"coalesce(sum({c}), 0) AS {c}" for c in combined_df.columns]
    )
