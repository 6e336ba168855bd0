"""Direct binary file I/O from Spark tasks, in a directory shared by all executors.

Each task attempt writes to unique file names. Only files from attempts that Spark commits are
listed in the directory's *manifest*, so failed or retried tasks cannot corrupt a dataset.
"""

from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tacklewise.session import qualify_path, make_dir, path_exists

MANIFEST = "manifest"


def create_dataset_dir(spark: SparkSession, dataset_dir: str) -> str:
    """Create ``dataset_dir`` and return its qualified path. Raise if it already has a dataset."""
    if has_manifest(spark, dataset_dir):
        raise FileExistsError(
            f"{dataset_dir} already holds a dataset. Choose another folder."
        )
    make_dir(spark, dataset_dir)
    return qualify_path(spark, dataset_dir)


def has_manifest(spark: SparkSession, dataset_dir: str) -> bool:
    return path_exists(spark, f"{dataset_dir}/{MANIFEST}")


def write_manifest(files: DataFrame, dataset_dir: str) -> None:
    files.write.parquet(f"{dataset_dir}/{MANIFEST}")


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return spark.read.parquet(f"{dataset_dir}/{MANIFEST}")


def repartition_per_file(files: DataFrame) -> DataFrame:
    """Repartition into as many partitions as files, since rows are small but costly to process."""
    return files.repartition(max(1, files.count()))


def create_file(path: str) -> pa.NativeFile:
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_output_stream(fs_path, compression=None, buffer_size=2**20)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access, using memory mapping if local and range reads otherwise."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
