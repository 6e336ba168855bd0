"""Read and write token ids as flat binary files that can be memory-mapped for training.

A dataset is a directory of shards. Each shard stores a sorted ``doc_id`` range in three headerless
files of little-endian integers:

* ``NAME.bin``: unsigned token ids, 16-bit if the vocabulary fits and 32-bit otherwise;
* ``NAME.idx``: unsigned 64-bit token offsets of the documents, followed by the total token count;
* ``NAME.doc``: the signed 64-bit ``doc_id`` of each document.

The manifest has one row per shard. A shard's ``base``, the token count of all preceding shards, is
a prefix sum over those rows, so shards are written in parallel and never rewritten.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tacklewise.llm import files
from tacklewise.llm.corpus import get_document_texts
from tacklewise.llm.ragged import to_binary_array, differs_from_previous
from tacklewise.llm.tasks import Columns, map_partitions
from tacklewise.llm.tokenizing import ID_TYPE, Encoder, broadcast_encoder
from tacklewise.operators.ranking import with_running_totals
from tacklewise.session import checkpoint, qualify_path

OFFSET_TYPE = np.dtype("<u8")
DOC_ID_TYPE = np.dtype("<i8")
SHARD_SCHEMA = (
    "name string, id_bytes int, first_doc_id long, n_docs long, n_tokens long"
)
IDS_PER_BATCH = 2**20


def write_token_files(
    documents: DataFrame, data_dir: str, tokenizer_path: str, eos_id: int
) -> None:
    """Tokenise each document, append ``eos_id`` and write a new dataset to ``data_dir``.

    Texts are never truncated, null texts are treated as empty, and empty input produces a dataset
    with no shards. Null and duplicate ids are handled by ``corpus.deduplicate_by_id``, and other
    columns are ignored.
    """
    spark = documents.sparkSession
    get_encoder, data_dir = broadcast_encoder(
        spark, tokenizer_path
    ), files.create_dataset_dir(spark, data_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is not None:
            first_doc_id = first_batch["doc_id"][0].as_py()
            yield _write_shard(
                chain([first_batch], batches),
                data_dir,
                first_doc_id,
                get_encoder(),
                eos_id,
            )

    sorted_docs = (
        get_document_texts(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    files.write_manifest(
        map_partitions(sorted_docs, write_partition, SHARD_SCHEMA), data_dir
    )


def list_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset manifest with each shard's global token offset as ``base``."""
    shards = files.read_manifest(spark, data_dir)
    running_totals = with_running_totals(shards, ["first_doc_id"], ["n_tokens"])
    return running_totals.selectExpr(
        *shards.columns, "running_n_tokens - n_tokens AS base"
    )


def read_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    data_dir = qualify_path(spark, data_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(data_dir, shard)

    shards = files.repartition_per_file(checkpoint(list_shards(spark, data_dir)))
    return map_partitions(
        shards, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    data_dir: str,
    first_doc_id: int,
    encoder: Encoder,
    eos_id: int,
) -> Columns:
    name = f"from-{first_doc_id:020}-{uuid.uuid4().hex[:12]}"
    id_bytes = 2 if max(encoder.greatest_id, eos_id) < 2**16 else 4
    n_docs = n_tokens = 0
    with (
        files.create_file(f"{data_dir}/{name}.bin") as id_file,
        files.create_file(f"{data_dir}/{name}.idx") as offset_file,
        files.create_file(f"{data_dir}/{name}.doc") as doc_id_file,
    ):
        offset_file.write(np.zeros(1, OFFSET_TYPE))
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"], eos_id)
            id_file.write(ids.astype(f"<u{id_bytes}"))
            offset_file.write((n_tokens + offsets[1:]).astype(OFFSET_TYPE))
            doc_id_file.write(batch["doc_id"].to_numpy().astype(DOC_ID_TYPE))
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(ids)
    return {
        "name": [name],
        "id_bytes": [id_bytes],
        "first_doc_id": [first_doc_id],
        "n_docs": [n_docs],
        "n_tokens": [n_tokens],
    }


def _read_shard(data_dir: str, shard: dict) -> Iterator[Columns]:
    path = f"{data_dir}/{shard['name']}"
    dtype = np.dtype(f"<u{shard['id_bytes']}")
    with (
        files.open_file(f"{path}.bin") as id_file,
        files.open_file(f"{path}.idx") as offset_file,
        files.open_file(f"{path}.doc") as doc_id_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), OFFSET_TYPE).astype(np.int64)
        doc_ids = np.frombuffer(doc_id_file.read_buffer(), DOC_ID_TYPE)
        if (
            len(offsets) != len(doc_ids) + 1
            or offsets[-1] * dtype.itemsize != id_file.size()
        ):
            raise ValueError(f"The files of the shard {path} do not fit together.")
        batch_starts = np.flatnonzero(
            differs_from_previous(offsets[:-1] // IDS_PER_BATCH)
        )
        for start, end in pairwise([*batch_starts, len(doc_ids)]):
            batch_offsets = offsets[start : end + 1] - offsets[start]
            ids = np.frombuffer(
                id_file.read_buffer(batch_offsets[-1] * dtype.itemsize), dtype
            )
            yield {
                "doc_id": doc_ids[start:end],
                "start": shard["base"] + offsets[start:end],
                "n_tokens": np.diff(batch_offsets),
                "ids": to_binary_array(ids.astype(ID_TYPE), batch_offsets),
            }
