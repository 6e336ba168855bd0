"""Leaderboards that are updated incrementally as tracking data arrives.

Each micro-batch is aggregated per attempt before the join with tackles. A streaming aggregation
would need unbounded per-attempt state to do this. Here, the only state kept between batches is one
running total per club and player.
"""

from pyspark.sql import DataFrame, SparkSession

from tacklewise.operators.joins import build_join_prefilter
from tacklewise.operators.repeats import ROW_COUNT_COLUMN
from tacklewise.plans.examples import deduplicate_attempts
from tacklewise.plans.leaderboards import (
    build_leaderboard_entries,
    aggregate_leaderboard_totals,
    count_frames_per_attempt,
    rank_leaderboards,
)
from tacklewise.session import Scratch, path_exists, create_report_df
from tacklewise.sources.output import Output
from tacklewise.sources.schemas import ATTEMPT_KEY
from tacklewise.sources.tables import read_tables, stream_table
from tacklewise.streaming.sinks import run_available_now, dataset_and_checkpoint_names

LEADERBOARDS_DATASET = "live_leaderboards"
TOTALS_DATASET = "live_totals"
LEADERBOARDS_SCHEMA = "board string, place int, club string, player_id bigint, display_name string, frames bigint"


def publish_boards(
    frames: DataFrame, players: DataFrame, output: Output, batch_no: int
) -> None:
    """Add a batch's per-attempt frame counts to the running totals and overwrite the leaderboards.

    The totals alternate between two directories. Each batch reads the previous batch's directory
    and overwrites the other, so replaying a batch after a restart is idempotent.
    """
    entries = build_leaderboard_entries(
        frames, f"frames * {ROW_COUNT_COLUMN} AS frames", "team", "player"
    )
    if batch_no > 0:
        previous_totals = output.read_parquet(
            f"{TOTALS_DATASET}/{(batch_no - 1) % 2}", entries.schema
        )
        entries = entries.unionByName(previous_totals)
    totals = output.save_parquet(
        aggregate_leaderboard_totals(entries, "frames"),
        f"{TOTALS_DATASET}/{batch_no % 2}",
    )
    output.write_parquet(
        rank_leaderboards(totals, players, "frames"), LEADERBOARDS_DATASET
    )


def stream_leaderboards(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the top three clubs and players in the ``live_leaderboards`` table.

    Attempts are deduplicated and counted once per run. An attempt contributes to the totals only
    after its frames have arrived.
    """
    tackles, players = read_tables(spark, source_dir, "tackles", "players")
    tracking = stream_table(spark, source_dir, "tracking", files_per_batch)
    output = Output(spark, output_dir).claim(
        "stream_leaderboards",
        TOTALS_DATASET,
        *dataset_and_checkpoint_names(LEADERBOARDS_DATASET),
    )
    with Scratch(spark) as scratch:
        attempts = scratch.store(deduplicate_attempts(tackles))
        prefilter_tracking = build_join_prefilter(attempts, ATTEMPT_KEY, "player_id")

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            frames = count_frames_per_attempt(
                prefilter_tracking(batch_df), "club"
            ).join(attempts, ATTEMPT_KEY)
            publish_boards(frames, players, output, batch_no)

        writer = tracking.selectExpr(*ATTEMPT_KEY, "club").writeStream
        run_available_now(
            writer.foreachBatch(process_batch), output, LEADERBOARDS_DATASET
        )
    if not path_exists(spark, output.path(LEADERBOARDS_DATASET)):
        return create_report_df(spark, [], LEADERBOARDS_SCHEMA)
    return output.read_parquet(LEADERBOARDS_DATASET, LEADERBOARDS_SCHEMA)
