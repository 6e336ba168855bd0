"""Approximate nearest neighbour search by inner product, using learned partitions.

Each vector is assigned to the partition the router ranks highest. A query probes its top-ranked
partitions, and the candidates are ranked by exact inner product. The number of probes is calibrated
so that sample queries reach a target recall against brute-force search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, xxhash64

from tacklewise.llm.corpus import deduplicate_by_id
from tacklewise.llm.ragged import to_list_array, lengths_to_offsets, concat_ranges
from tacklewise.llm.router import Router, fit_router
from tacklewise.llm.tasks import Columns, map_batches, map_groups, map_partitions
from tacklewise.operators.ranking import top_n_per_group
from tacklewise.session import checkpoint

SAMPLE_SIZE = 8192
SAMPLE_ROWS_PER_PARTITION = 16
DEFAULT_TARGET_RECALL = 0.95
CALIBRATION_QUERIES = 256

# Approximate number of indexed vectors, and of queries, that one task compares.
BLOCK_ROWS = 4096
QUERIES_PER_MATMUL = 256

SCORE_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """Indexed ``vectors`` with their ``partition``, the partition ``sizes``, and the ``router``."""

    vectors: DataFrame
    sizes: np.ndarray
    router: Router

    @property
    def dimensions(self) -> int:
        return len(self.router.hidden)


def build_index(
    embeddings: DataFrame,
    num_partitions: int | None = None,
    sample_size: int = SAMPLE_SIZE,
) -> VectorIndex:
    """Index every ``embedding`` by its ``vec_id``.

    Partitions are learned from at most ``sample_size`` distinct vectors, sampled by hash.
    ``num_partitions`` defaults to twice the cube root of the row count and is capped at one
    partition per 16 sample rows.

    Vectors are excluded if they are null, all zero, contain a null or non-finite component, or
    differ from the most common length. An empty table produces an index that returns no matches.
    Null and duplicate ids are handled by ``corpus.deduplicate_by_id``. Other columns are ignored.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    length_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
    dimensions, row_count = length_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    vectors = valid_df.filter(f"size(embedding) = {dimensions}")

    sample = (
        _embedding_matrix(_sample_vectors(vectors, row_count, sample_size))
        if row_count
        else np.ones((1, 1))
    )
    target_partitions = num_partitions or round(2 * math.cbrt(row_count))
    router = fit_router(
        sample, max(1, min(target_partitions, len(sample) // SAMPLE_ROWS_PER_PARTITION))
    )

    def assign_partitions(batch: pa.RecordBatch) -> Columns:
        return {
            **_vector_columns(batch),
            "partition": router.rank(_embedding_matrix(batch))[:, 0],
        }

    assigned_df = checkpoint(
        map_batches(
            vectors, assign_partitions, f"{vectors.schema.toDDL()}, partition int"
        )
    )
    return VectorIndex(assigned_df, _partition_sizes(assigned_df, router), router)


def recall_by_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    sample_size: int = CALIBRATION_QUERIES,
) -> np.ndarray:
    """Return the recall when probing 1, 2, 3, ... partitions.

    Uses at most ``sample_size`` distinct queries, with brute force over all rows as ground truth.
    """
    queries = _filter_valid_queries(index, queries)
    if not (query_count := queries.count()):
        return np.ones(index.router.partitions)
    sample = _sample_vectors(queries, query_count, sample_size).sort_by("vec_id")
    broadcast_sample = queries.sparkSession.sparkContext.broadcast(sample)

    def find_partition_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        top_matches, retained_batches = None, []
        for batch in batches:
            candidates = pa.concat_batches([*retained_batches, batch])
            top_matches, row_indices = _find_top_k_matches(
                broadcast_sample.value, candidates, k
            )
            retained_batches = [candidates.take(np.unique(row_indices))]
        if top_matches:
            yield {
                **top_matches,
                "partition": candidates["partition"].take(row_indices),
            }

    matches = map_partitions(
        index.vectors, find_partition_top_k, f"{SCORE_SCHEMA}, partition int"
    )
    ground_truth = _rank_top_k(matches, k).toArrow()
    if not len(ground_truth):
        return np.ones(index.router.partitions)
    partition_ranks = index.router.rank(_embedding_matrix(sample)).argsort(axis=1)
    query_indices = np.searchsorted(sample["vec_id"], ground_truth["query_id"])
    probe_ranks = partition_ranks[query_indices, ground_truth["partition"].to_numpy()]
    return np.cumsum(np.bincount(probe_ranks, minlength=index.router.partitions)) / len(
        ground_truth
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Each query searches ``probes`` partitions (by default, enough for a recall of 0.95), or more if
    those contain too few vectors. A query never matches its own id, and ties go to the smaller id.
    Queries are validated as in ``build_index``. Large partitions are compared in blocks;
    ``block_rows`` does not affect the result.
    """
    router, sizes = index.router, index.sizes
    probes = probes or 1 + int(
        np.argmax(recall_by_probes(index, queries, k) >= DEFAULT_TARGET_RECALL)
    )
    queries = _filter_valid_queries(index, queries)

    def route_queries(batch: pa.RecordBatch) -> Columns:
        order = router.rank(_embedding_matrix(batch))
        preceding_rows = np.cumsum(sizes[order], axis=1) - sizes[order]
        probe_mask = (
            (np.arange(router.partitions) < probes) | (preceding_rows <= k)
        ) & (sizes[order] > 0)
        probed_partitions = to_list_array(
            order[probe_mask], lengths_to_offsets(probe_mask.sum(axis=1))
        )
        return {**_vector_columns(batch), "visited": probed_partitions}

    def score_tile(tile: pa.RecordBatch) -> Columns:
        is_query = tile["is_query"].to_numpy(zero_copy_only=False)
        return _find_top_k_matches(tile.filter(is_query), tile.filter(~is_query), k)[0]

    routed_df = map_batches(
        queries, route_queries, f"{queries.schema.toDDL()}, visited array<int>"
    )
    query_probes = checkpoint(routed_df).selectExpr(
        "vec_id", "embedding", "explode(visited) AS partition"
    )
    block_counts = {
        "stored_block": sizes // block_rows + 1,
        "query_block": _partition_sizes(query_probes, router) // block_rows + 1,
    }
    tiles = _replicate_across_blocks(
        index.vectors, block_counts, "stored_block"
    ).unionByName(_replicate_across_blocks(query_probes, block_counts, "query_block"))
    matches = map_groups(tiles, ["partition", *block_counts], score_tile, SCORE_SCHEMA)
    return _rank_top_k(matches, k).selectExpr(
        "query_id", "place AS rank", "vec_id", "score"
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    projected_df = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    return deduplicate_by_id(projected_df, "vec_id", "embedding").filter(
        "exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    )


def _filter_valid_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    return _filter_valid_embeddings(queries).filter(
        f"size(embedding) = {index.dimensions}"
    )


def _sample_vectors(vectors: DataFrame, row_count: int, size: int) -> pa.RecordBatch:
    """Sample at most ``size`` distinct vectors, in an order that depends only on the data."""
    sampled_df = vectors.filter(
        f"pmod(xxhash64(vec_id), {row_count}) < {2 * size + 64}"
    )
    distinct_df = sampled_df.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    limited_df = distinct_df.orderBy(xxhash64("vec_id")).limit(size)
    return pa.concat_batches(limited_df.toArrow().to_batches())


def _partition_sizes(df: DataFrame, router: Router) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array(
        [counts.get(partition, 0) for partition in range(router.partitions)]
    )


def _replicate_across_blocks(
    df: DataFrame, block_counts: dict[str, np.ndarray], salt_column: str
) -> DataFrame:
    """Hash each row to one ``salt_column`` block and replicate it to each block of the other side."""
    for name, counts in block_counts.items():
        count = lit(counts.tolist())[col("partition")]
        hashed_block = pmod(F.hash("vec_id"), count)
        all_blocks = explode(sequence(lit(0), count - 1))
        df = df.withColumn(name, hashed_block if name == salt_column else all_blocks)
    return df.withColumn("is_query", lit(salt_column == "query_block"))


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(scores, [desc("score"), "vec_id"], k, ["query_id"])


def _vector_columns(batch: pa.RecordBatch) -> Columns:
    return {"vec_id": batch["vec_id"], "embedding": batch["embedding"]}


def _embedding_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["embedding"].flatten().to_numpy().astype(float).reshape(len(batch), -1)


def _find_top_k_matches(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int
) -> tuple[Columns, np.ndarray]:
    """Return each query's top ``k`` matches and their row indices in ``candidates``."""
    query_ids = queries["vec_id"].to_numpy()
    vector_ids = candidates["vec_id"].to_numpy()
    matches = [(query_ids[:0], np.zeros(0, int), np.zeros(0))]
    if len(queries) and len(candidates):
        query_vectors = _embedding_matrix(queries)
        vectors = _embedding_matrix(candidates)
        for start in range(0, len(queries), QUERIES_PER_MATMUL):
            chunk = slice(start, start + QUERIES_PER_MATMUL)
            matches.append(
                _shortlist_and_rescore(
                    query_ids[chunk], query_vectors[chunk], vector_ids, vectors, k
                )
            )
    matched_query_ids, row_indices, scores = map(
        np.concatenate, zip(*matches, strict=True)
    )
    return {
        "query_id": matched_query_ids,
        "vec_id": vector_ids[row_indices],
        "score": scores,
    }, row_indices


def _shortlist_and_rescore(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    vector_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shortlist candidates by matrix product, with a rounding tolerance, then rescore them.

    A matrix product can round the scores of identical vectors differently. Rescoring one dimension
    at a time ensures that they tie regardless of position.
    """
    is_not_self = query_ids[:, None] != vector_ids
    approx_scores = np.where(is_not_self, query_vectors @ vectors.T, -np.inf)
    effective_k = min(k, len(vector_ids))
    thresholds = np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k]
    thresholds -= 1e-9 * np.abs(query_vectors).sum(axis=1) * np.abs(vectors).max()
    query_indices, row_indices = np.nonzero(
        is_not_self & ~(approx_scores < thresholds[:, None])
    )

    scores = np.zeros(len(row_indices))
    for query_components, vector_components in zip(
        query_vectors.T, vectors.T, strict=True
    ):
        scores += query_components[query_indices] * vector_components[row_indices]
    counts = np.bincount(query_indices)
    top_positions = concat_ranges(
        lengths_to_offsets(counts)[:-1], np.minimum(counts, k)
    )
    top_indices = np.lexsort((vector_ids[row_indices], -scores, query_indices))[
        top_positions
    ]
    return (
        query_ids[query_indices[top_indices]],
        row_indices[top_indices],
        scores[top_indices],
    )
