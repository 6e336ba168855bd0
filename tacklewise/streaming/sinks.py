"""Run streaming queries over the available input, storing checkpoints next to the output."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tacklewise.sources.output import Output


def dataset_and_checkpoint_names(dataset_name: str) -> tuple[str, str]:
    """Return the names of a stream's output dataset and its checkpoint directory."""
    return dataset_name, f"{dataset_name}_progress"


def get_checkpoint_location(output: Output, dataset_name: str) -> str:
    return output.own_path(dataset_and_checkpoint_names(dataset_name)[1])


def run_available_now(
    writer: DataStreamWriter, output: Output, dataset_name: str
) -> None:
    """Process all files that earlier runs have not committed, then stop."""
    checkpointed_writer = writer.option(
        "checkpointLocation", get_checkpoint_location(output, dataset_name)
    )
    query = checkpointed_writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_table(
    stream_df: DataFrame, output: Output, dataset_name: str
) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics and return the full table.

    The file sink's metadata log lists the files of committed batches, and readers see only those.
    """
    run_available_now(
        stream_df.writeStream.format("parquet").option(
            "path", output.own_path(dataset_name)
        ),
        output,
        dataset_name,
    )
    return output.read_parquet(dataset_name, stream_df.schema)
