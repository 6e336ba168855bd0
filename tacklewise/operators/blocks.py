"""A left join that shuffles its large side in compressed blocks instead of row by row.

Tracking data is over four times larger as individual rows than in Parquet. Adjacent rows in a file
are therefore serialised as a block, and Spark joins each block to the right-side rows for its keys.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, collect_list, expr, struct

from tacklewise.operators.repeats import ROW_COUNT_COLUMN, deduplicate_with_counts
from tacklewise.session import checkpoint, fits_broadcast

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limits how many rows a task deserialises at a time. A hot key is split across many blocks.
BLOCK_ROWS = 50_000

# A right-side row is shuffled once per block containing its key, which only pays off if it matches
# many rows.
MIN_ROWS_PER_KEY = 10


def left_join_in_blocks(
    left_df: DataFrame, right_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Left-join a Parquet scan to ``right_df``. Columns must be flat and join key types must match.

    Falls back to a regular join if ``right_df`` can be broadcast or rows are not clustered by key.
    """
    regular_join = left_df.join(right_df, keys, "left")
    if fits_broadcast(right_df):
        return regular_join
    # The row index is stable across scans, regardless of how the file is split.
    block_id = expr(
        f"xxhash64(_metadata.file_path, _metadata.row_index DIV {BLOCK_ROWS})"
    )
    with_block_id = left_df.withColumn("block_id", block_id)
    block_keys = checkpoint(
        deduplicate_with_counts(with_block_id.select("block_id", *keys))
    )
    [rows_per_key] = block_keys.agg(avg(ROW_COUNT_COLUMN)).first()
    if rows_per_key is None or rows_per_key < MIN_ROWS_PER_KEY:
        return regular_join
    matches_agg = collect_list(struct(*right_df.columns)).alias("partners")
    matches_per_block = (
        block_keys.join(right_df, keys).groupBy("block_id").agg(matches_agg)
    )
    blocks = with_block_id.mapInArrow(
        _serialise_blocks, "block_id bigint, block binary"
    )
    joined = blocks.join(matches_per_block.hint("merge"), "block_id", "left")
    return joined.mapInArrow(
        partial(_deserialise_and_join_blocks, keys, regular_join.columns),
        regular_join.schema,
    )


def _split_by_block_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = pc.run_end_encode(batch["block_id"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in pairwise([0, *ends]))


def _serialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_id, runs in groupby(
        _split_by_block_id(batches), lambda run: run["block_id"][0].as_py()
    ):
        table = pa.Table.from_batches(runs).drop_columns("block_id")
        sink = pa.BufferOutputStream()
        pq.write_table(table, sink, compression="zstd", write_statistics=False)
        yield pa.record_batch(
            {"block_id": [block_id], "block": [sink.getvalue().to_pybytes()]}
        )


def _deserialise_and_join_blocks(
    keys: list[str], columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, block in enumerate(batch["block"]):
            left_table = pq.ParquetFile(block.as_buffer()).read(use_threads=False)
            right_table = pa.Table.from_struct_array(
                batch["partners"][i : i + 1].flatten()
            )
            joined = left_table.join(
                right_table, keys, join_type="left outer", use_threads=False
            )
            yield from joined.select(columns).to_batches()
