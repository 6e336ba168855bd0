"""Run numpy and Arrow code in Spark tasks, on batches of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tacklewise.session import get_shared_dir, write_file

# Return type of task functions: arrays or lists keyed by column name.
Columns = Mapping[str, object]
BatchFunction = Callable[[pa.RecordBatch], Columns]

PACKAGE = "tacklewise"

# Keep batches small, since intermediate arrays use tens of bytes per byte of text.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**21

BINS_PER_BLOCK = 1024
MAX_SHARD_TASKS = 100_000


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and set the Arrow batch size limit if unset."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    if not any(path.rpartition("/")[2].startswith(PACKAGE) for path in sc.listFiles):
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for name, source in _iter_module_files(resources.files(PACKAGE), PACKAGE):
                zip_file.writestr(name, source)
        path = f"{get_shared_dir(spark)}/{PACKAGE}-{uuid.uuid4().hex}.zip"
        write_file(spark, path, archive.getvalue())
        sc.addPyFile(path)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to an iterator over each partition's non-empty Arrow batches."""
    prepare_workers(df.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_partition(batches):
        for columns in func(batch for batch in batches if batch.num_rows):
            yield from _to_arrow_table(columns, arrow_schema).to_batches()
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each batch independently."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. The caller must limit group sizes."""
    prepare_workers(df.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        result = _to_arrow_table(
            func(pa.concat_batches(group.to_batches())), arrow_schema
        )
        _release_memory()
        return result

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_shards(
    df: DataFrame, key: str, num_shards: int, func: BatchFunction, schema: str
) -> DataFrame:
    """Shard rows by a hash of ``key`` and run ``map_groups``, spreading shards evenly over tasks."""
    sharded = df.withColumn("shard", expr(f"int(pmod(xxhash64({key}), {num_shards}))"))
    repartitioned = sharded.repartitionById(min(num_shards, MAX_SHARD_TASKS), "shard")
    return map_groups(repartitioned, ["shard"], func, schema)


def compute_histogram(
    df: DataFrame, get_bins: Callable[[pa.RecordBatch], np.ndarray], num_bins: int
) -> np.ndarray:
    """Count the bin indices returned by ``get_bins`` across all batches.

    Each task emits one partial histogram, split into blocks that are summed in parallel.
    """

    def build_partial_histogram(batches):
        total = sum(
            np.bincount(get_bins(batch), minlength=num_bins) for batch in batches
        )
        if np.any(total):
            starts = range(0, num_bins, BINS_PER_BLOCK)
            yield {"start": starts, "counts": np.split(total, starts[1:])}

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += (
                batch["counts"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
            )
        yield pa.record_batch(
            {"start": batch["start"][:1], "counts": [total]}, batch.schema
        )

    schema = "start int, counts array<long>"
    blocks = (
        map_partitions(df, build_partial_histogram, schema)
        .groupBy("start")
        .applyInArrow(sum_blocks, schema)
    )
    counts = np.zeros(num_bins, np.int64)
    for start, block in blocks.collect():
        counts[start : start + len(block)] = block
    return counts


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as numpy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _release_memory() -> None:
    """Release unused Arrow memory so that idle workers don't withhold it from Spark's own tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.table({name: columns[name] for name in schema.names}, schema)


def _iter_module_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
