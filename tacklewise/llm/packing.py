"""Pack token ids into fixed-capacity sequences using the minimum bin slack heuristic.

A document is split only if it exceeds the capacity. Chunks are hash-partitioned into pools, so each
pool reflects the corpus's length distribution and is packed independently. Within a pool, each
sequence takes the longest remaining chunk plus the multiset of lengths that best fills it, found
with a subset-sum bitset (Fleszar and Hindi, "New heuristics for one-dimensional bin-packing", 2002).
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tacklewise.llm.tasks import Columns, map_shards
from tacklewise.llm.tokenizing import ID_TYPE, encode_documents
from tacklewise.session import checkpoint

CAPACITY = 2048
CHUNKS_PER_POOL = 8192


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise and pack documents, returning chunks with their ``ids`` and sequence positions.

    Every document ends with ``end_id``; null or empty text produces only that token. Long documents
    span as many sequences as needed, and an empty table produces none. Null and duplicate ids are
    handled by ``corpus.deduplicate_by_id``. Other columns are ignored.
    """
    # Each token covers at least one byte, which bounds the chunk count without encoding first.
    max_chunks_per_doc = f"1 + coalesce(octet_length(text), 0) DIV {capacity}"
    [max_chunks] = documents.selectExpr(f"sum({max_chunks_per_doc})").first()
    encoded_df = encode_documents(documents, tokenizer_path, end_id)
    return pack_chunks(
        split_into_chunks(encoded_df, capacity), capacity, piece_count=max_chunks
    )


def split_into_chunks(encoded_df: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Split each document's ``ids`` into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start`` (token offset), ``length``, ``ids`` and ``doc_tokens``.
    """
    bytes_per_id = ID_TYPE.itemsize
    return (
        encoded_df.selectExpr(
            "doc_id", "ids", f"length(ids) DIV {bytes_per_id} AS doc_tokens"
        )
        .filter("doc_tokens > 0")
        .selectExpr("*", f"explode(sequence(0L, doc_tokens - 1, {capacity})) AS start")
        .selectExpr(
            "doc_id",
            "start",
            f"least(doc_tokens - start, {capacity}) AS length",
            f"substring(ids, start * {bytes_per_id} + 1, {capacity * bytes_per_id}) AS ids",
            "doc_tokens",
        )
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    pool_pieces: int = CHUNKS_PER_POOL,
    piece_count: int | None = None,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    ``doc_id`` and ``start`` identify a chunk and break ties on ``length``, so the result is
    independent of input partitioning and order. Other columns pass through, except those named
    ``sequence_id``, ``offset`` or ``shard``. Sequence ids are unique but may have gaps. If no
    ``piece_count`` estimate is given, the chunks are checkpointed and counted.
    """
    chunks = chunks.drop("sequence_id", "offset", "shard")
    if piece_count is None:
        chunks = checkpoint(chunks)
        piece_count = chunks.count()
    num_pools = max(1, math.ceil(piece_count / pool_pieces))

    def pack_pool(pool: pa.RecordBatch) -> Columns:
        pool = pool.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        sequence_indices, offsets = assign_chunks_to_sequences(
            pool["length"].to_pylist(), capacity
        )
        sequence_ids = sequence_indices * num_pools + pool["shard"].to_numpy()
        passthrough_columns = {name: pool[name] for name in pool.column_names}
        return {**passthrough_columns, "sequence_id": sequence_ids, "offset": offsets}

    schema = f"{chunks.schema.toDDL()}, sequence_id long, offset long"
    return map_shards(chunks, "doc_id, start", num_pools, pack_pool, schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    return (
        packed_df.groupBy("sequence_id")
        .agg(expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (before, next) -> concat(before, next)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def assign_chunks_to_sequences(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based sequence index and the offset of each chunk in a pool."""
    chunks_by_length: dict[int, list[int]] = {}
    for chunk_index, length in reversed(list(enumerate(lengths))):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} ids does not go into sequences of {capacity}."
            )
        chunks_by_length.setdefault(length, []).append(chunk_index)

    sequence_indices, offsets = np.zeros((2, len(lengths)), np.int64)
    for sequence_index, pattern in enumerate(
        _iter_packing_patterns(Counter(lengths), capacity)
    ):
        offset = 0
        for length in pattern:
            chunk_index = chunks_by_length[length].pop()
            sequence_indices[chunk_index], offsets[chunk_index] = sequence_index, offset
            offset += length
    return sequence_indices, offsets


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter:
    """Return how many of each length to take for the largest sum not exceeding ``capacity``.

    Bit n of ``reachable`` is set if some subset sums to n. Each count is split into groups of 1, 2,
    4 and so on. The search stops at the first exact fit, which favours earlier lengths.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts:
        count = min(count, capacity // length)
        group_size = 1
        while count:
            history.append((reachable, length, group_size))
            reachable = (reachable | reachable << length * group_size) & capacity_mask
            count -= group_size
            group_size = min(2 * group_size, count)
        if reachable >> capacity:
            break

    selected_counts = Counter()
    total = reachable.bit_length() - 1
    for prev_reachable, length, group_size in reversed(history):
        if not prev_reachable >> total & 1:
            selected_counts[length] += group_size
            total -= length * group_size
    return selected_counts


def _iter_packing_patterns(
    length_counts: Counter, capacity: int
) -> Iterator[list[int]]:
    """Yield the chunk lengths of each sequence, repeating a pattern while enough chunks remain."""
    lengths = sorted(length_counts)
    while lengths:
        longest = lengths[-1]
        eligible_lengths = lengths[: bisect_right(lengths, capacity - longest)]
        candidates = (
            (length, length_counts[length] - (length == longest))
            for length in reversed(eligible_lengths)
        )
        pattern = solve_subset_sum(candidates, capacity - longest) + Counter([longest])
        repeats = min(
            length_counts[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            length_counts[length] -= repeats * count
            if not length_counts[length]:
                lengths.remove(length)
        yield from [sorted(pattern.elements(), reverse=True)] * repeats
