"""Team and player leaderboards for made and missed tackles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, explode, expr, lit

from tacklewise.operators.joins import build_join_prefilter
from tacklewise.operators.ranking import top_n_per_group
from tacklewise.operators.repeats import ROW_COUNT_COLUMN
from tacklewise.plans.examples import (
    LABEL,
    label_attempts,
    deduplicate_attempts,
    with_week,
)
from tacklewise.sources.schemas import ATTEMPT_KEY
from tacklewise.sources.tables import read_delivered_records, read_table, read_tables

TOP_N = 3


def count_frames_per_attempt(frames: DataFrame, *group_columns: str) -> DataFrame:
    """Count ``frames`` by player, play and ``group_columns``."""
    return frames.groupBy(*ATTEMPT_KEY, *group_columns).agg(expr("count(*) AS frames"))


def count_prefiltered_frames(
    tracking: DataFrame, tackles: DataFrame, *group_columns: str
) -> DataFrame:
    """Prefilter tracking to rows that may join to an attempt, then count frames per attempt."""
    return count_frames_per_attempt(
        build_join_prefilter(label_attempts(tackles), ATTEMPT_KEY, "player_id")(
            tracking
        ),
        *group_columns,
    )


def build_leaderboard_entries(
    df: DataFrame, metric_expr: str, *entity_types: str
) -> DataFrame:
    """Explode each row into one ``metric_expr`` entry per entity type ('team' or 'player')."""
    exploded_df = df.withColumn("kind", explode(lit(list(entity_types))))
    return exploded_df.selectExpr(
        f"concat(kind, IF({LABEL} = 1, '_made', '_missed')) AS board",
        "IF(kind = 'team', club, NULL) AS club",
        "IF(kind = 'player', player_id, NULL) AS player_id",
        metric_expr,
    )


def aggregate_leaderboard_totals(entries: DataFrame, metric: str) -> DataFrame:
    """Sum ``metric`` for each club or player on each leaderboard."""
    return entries.groupBy("board", "club", "player_id").agg(
        F.sum(metric).alias(metric)
    )


def rank_leaderboards(
    totals: DataFrame, players: DataFrame, metric: str, places: int = TOP_N
) -> DataFrame:
    """Select each leaderboard's top entries, then join player names. Ties go to the smaller key."""
    order_by = [desc(metric), asc_nulls_last("club"), "player_id"]
    player_names = players.groupBy("player_id").agg(
        expr("min(display_name) AS display_name")
    )
    return (
        top_n_per_group(totals, order_by, places, ["board"])
        .join(player_names, "player_id", "left")
        .selectExpr("board", "place", "club", "player_id", "display_name", metric)
    )


def build_frame_leaderboards(
    frames: DataFrame,
    tackles: DataFrame,
    players: DataFrame,
    places: int = TOP_N,
    named_clubs_only: bool = False,
) -> DataFrame:
    """Build the four leaderboards from ``frames``, the frame counts per attempt and club.

    An attempt without tracking data counts once, with a null club. Unless ``named_clubs_only`` is
    set, rows with a null club are ranked as a separate group.
    """
    tackles = tackles.dropna(subset=ATTEMPT_KEY)
    attempt_frame_counts = deduplicate_attempts(tackles).join(
        frames, ATTEMPT_KEY, "left"
    )
    entries = build_leaderboard_entries(
        attempt_frame_counts,
        f"{ROW_COUNT_COLUMN} * coalesce(frames, 1) AS frames",
        "team",
        "player",
    )
    totals = aggregate_leaderboard_totals(entries, "frames")
    if named_clubs_only:
        totals = totals.dropna("all", subset=["club", "player_id"])
    return rank_leaderboards(totals, players, "frames", places)


def tackle_leaderboards(
    spark: SparkSession,
    source_dir: str,
    places: int = TOP_N,
    named_clubs_only: bool = False,
) -> DataFrame:
    """Return the top ``places`` clubs and players by made and missed tackles, counted in frames."""
    tracking, tackles, players = read_tables(
        spark, source_dir, "tracking", "tackles", "players"
    )
    frame_counts = count_prefiltered_frames(tracking, tackles, "club")
    return build_frame_leaderboards(
        frame_counts, tackles, players, places, named_clubs_only
    )


def leaderboards_from_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the four frame-count leaderboards directly from raw CSV delivery lines."""
    tracking = read_delivered_records(spark, source_dir, "tracking")
    tackles = read_delivered_records(spark, source_dir, "tackles")
    frame_counts = count_prefiltered_frames(tracking, tackles, "club")
    return build_frame_leaderboards(
        frame_counts, tackles, read_table(spark, source_dir, "players")
    )


def event_leaderboards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the four leaderboards counting each attempt once, to avoid overweighting long plays.

    An attempt counts towards every club in its frames, or towards a null club if it has no frames.
    """
    tracking, tackles, players = read_tables(
        spark, source_dir, "tracking", "tackles", "players"
    )
    distinct_attempts = deduplicate_attempts(tackles)
    club_attempts = distinct_attempts.join(
        count_prefiltered_frames(tracking, tackles, "club"), ATTEMPT_KEY, "left"
    )
    entries = build_leaderboard_entries(
        club_attempts, "1L AS attempts", "team"
    ).unionByName(
        build_leaderboard_entries(
            distinct_attempts.selectExpr("*", "string(NULL) AS club"),
            "1L AS attempts",
            "player",
        )
    )
    return rank_leaderboards(
        aggregate_leaderboard_totals(entries, "attempts"), players, "attempts"
    )


def weekly_team_leaderboards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each week's top three clubs by made and missed tackles, counted in frames."""
    tracking, tackles = read_tables(spark, source_dir, "tracking", "tackles")
    frame_counts = count_prefiltered_frames(tracking, tackles, "club", "file_name")
    totals = (
        with_week(frame_counts.join(deduplicate_attempts(tackles), ATTEMPT_KEY))
        .groupBy("week", LABEL, "club")
        .agg(expr(f"sum(frames * {ROW_COUNT_COLUMN}) AS frames"))
    )
    order_by = [desc("frames"), asc_nulls_last("club")]
    top_clubs = top_n_per_group(totals, order_by, TOP_N, ["week", LABEL])
    return top_clubs.selectExpr("week", LABEL, "place", "club", "frames")


def player_tackle_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count tackles, misses, assists and forced fumbles per player, even if not in ``players``."""
    players, tackles = read_tables(spark, source_dir, "players", "tackles")
    metric_conditions = {
        "made": "tackle = 1",
        "missed": "missed_tackle = 1 AND NOT tackle <=> 1",
        "assists": "assist = 1",
        "forced_fumbles": "forced_fumble = 1",
    }
    totals = (
        tackles.distinct()
        .groupBy("player_id")
        .agg(
            *[
                expr(f"count_if({condition}) AS {name}")
                for name, condition in metric_conditions.items()
            ]
        )
    )
    all_players = players.selectExpr("*", "true AS is_listed").join(
        totals, "player_id", "full"
    )
    return all_players.fillna(
        {"is_listed": False, **dict.fromkeys(metric_conditions, 0)}
    ).selectExpr(
        "player_id",
        "is_listed",
        "display_name",
        "roster_position",
        *metric_conditions,
        "try_divide(made, made + missed) AS success_rate",
    )
