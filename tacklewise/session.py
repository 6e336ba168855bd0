"""Spark session utilities for shared storage, checkpointing and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing, contextmanager
from functools import partial

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_CONCURRENT_ACTIONS = 8

# Exceeds the possible number of weeks. A task that sees more partitions sorts its remaining rows.
MAX_OPEN_FILES = 128


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended config. The deployment sets master and resources."""
    return (
        SparkSession.builder.appName("tacklewise")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.maxConcurrentOutputFileWriters", "4")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir and not (
        current_dir
        and current_dir.startswith(f"{qualify_path(spark, configured_dir)}/")
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tacklewise-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class Scratch:
    """Intermediate Parquet tables in the shared directory, deleted when the ``with`` block exits.

    Unlike checkpoints, they support column pruning and give Spark size statistics for join
    planning. Any result needed after the block must be checkpointed or saved before it exits.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_temp_path(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        fs, hadoop_path = _get_filesystem_and_path(self.spark, self._folder)
        fs.delete(hadoop_path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as a new scratch table and read it back."""
        return materialise_to_parquet(df, f"{self._folder}/{uuid.uuid4().hex}")


def materialise_to_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table, by default in the shared directory, and read it back.

    The write's shuffle files are never reused, so Spark is configured to delete them immediately
    instead of waiting for garbage collection.
    """
    spark = df.sparkSession
    path = path or new_temp_path(spark, "table")
    with ExitStack() as stack:
        if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            stack.callback(spark.conf.unset, SHUFFLE_CLEANUP_SETTING)
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task of a partitioned write keep one file open per partition.

    Otherwise each task first sorts its rows by partition, buffering its whole split uncompressed.
    """
    previous_limit = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, max(int(previous_limit), MAX_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, previous_limit)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_evenly(df: DataFrame) -> DataFrame:
    """Rebalance and checkpoint ``df``. Use after a join or filter has skewed its partitions."""
    return checkpoint(df.hint("rebalance"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Supports any file system that Spark can read."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_dir(spark: SparkSession, path: str) -> None:
    """Create the directory ``path`` if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to ``path``, which must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_file_head(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read a file's first ``num_bytes`` bytes, decompressing if its extension matches a codec."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    codec = codec_factory.getCodec(hadoop_path)
    raw_stream = fs.open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(stream.readNBytes(num_bytes))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically in every process."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
        return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply ``action`` to all ``items`` concurrently and return the results in input order."""
    return run_concurrently(spark, *[partial(action, item) for item in items])


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
