"""Append-only tables built from streaming tracking data: typed records, examples and scores.

These streams are stateless and have no watermark, so late rows are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession

from tacklewise.operators.training import score
from tacklewise.plans.deliveries import weekly_tracking_records
from tacklewise.plans.examples import (
    HOLDOUT_PLAY_PREDICATE,
    STORED_COLUMNS,
    build_examples,
    read_counted_examples,
)
from tacklewise.plans.predictions import (
    PREDICTION_COLUMNS,
    load_model,
    save_logistic_model,
)
from tacklewise.session import path_exists
from tacklewise.sources.output import Output
from tacklewise.sources.schemas import FRAME_KEY
from tacklewise.sources.tables import read_static_table, stream_table
from tacklewise.streaming.sinks import (
    append_to_table,
    get_checkpoint_location,
    dataset_and_checkpoint_names,
)

TRACKING_DATASET = "streamed_tracking"
EXAMPLES_DATASET = "streamed_examples"
SCORES_DATASET = "streamed_scores"
MODEL_NAME = "stream_model"


def stream_weekly_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parse incoming lines of weekly tracking files and append them to ``streamed_tracking``."""
    lines = stream_table(spark, source_dir, "csv_lines", files_per_batch)
    output = Output(spark, output_dir).claim(
        "stream_weekly_ingest", *dataset_and_checkpoint_names(TRACKING_DATASET)
    )
    return append_to_table(weekly_tracking_records(lines), output, TRACKING_DATASET)


def stream_cleaned_frames(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Label and clean incoming tracking rows and append them to ``streamed_examples``."""
    examples = _read_examples_stream(spark, source_dir, files_per_batch)
    output = Output(spark, output_dir).claim(
        "stream_cleaned_frames", *dataset_and_checkpoint_names(EXAMPLES_DATASET)
    )
    return append_to_table(
        examples.selectExpr(*FRAME_KEY, *STORED_COLUMNS), output, EXAMPLES_DATASET
    )


def stream_tackle_scoring(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming examples with the logistic ``stream_model`` and append to ``streamed_scores``.

    The model is trained on the non-holdout plays before the stream first starts. Once a checkpoint
    exists, the model is loaded without retraining, so all scores in the table are comparable.
    """
    output = Output(spark, output_dir).claim(
        "stream_tackle_scoring",
        MODEL_NAME,
        *dataset_and_checkpoint_names(SCORES_DATASET),
    )
    if not path_exists(spark, get_checkpoint_location(output, SCORES_DATASET)):
        train_df = read_counted_examples(spark, source_dir).where(
            f"NOT {HOLDOUT_PLAY_PREDICATE}"
        )
        save_logistic_model(train_df, output, MODEL_NAME)
    examples = _read_examples_stream(spark, source_dir, files_per_batch)
    scores = score(load_model(output, MODEL_NAME), examples)
    return append_to_table(
        scores.selectExpr(*PREDICTION_COLUMNS), output, SCORES_DATASET
    )


def _read_examples_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int | None
) -> DataFrame:
    tracking = stream_table(spark, source_dir, "tracking", files_per_batch)
    plays, tackles = (
        read_static_table(spark, source_dir, name) for name in ("plays", "tackles")
    )
    return build_examples(tracking, plays, tackles)
