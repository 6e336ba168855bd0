import math

import numpy as np
import pytest

from tacklewise.llm.nearest import build_index, recall_by_probes, search
from tacklewise.llm.queries import nearest_neighbours
from tacklewise.llm.router import balanced_partition, l2_normalise, build_knn_graph
from tests.llm.made_up import read_stored_rows, table

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def generate_clustered_vectors(count: int, clusters: int = 8) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(clusters, 16))[np.arange(count) % clusters]
    return (centres + 0.2 * rng.normal(size=(count, 16))).astype("f")


def brute_force_neighbours(rows, query_ids, k: int) -> list[tuple]:
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], float)
    neighbours = []
    for query_id in query_ids:
        scores = (vectors * vectors[ids == query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbours += [
            (query_id, rank, ids[i], pytest.approx(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual, expected) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_graph_partitions_are_balanced_and_preserve_clusters():
    points = l2_normalise(generate_clustered_vectors(803))
    neighbours = build_knn_graph(points, 10)
    partition_ids = balanced_partition(points, neighbours, 8)
    assert set(np.bincount(partition_ids)) == {100, 101}
    assert (partition_ids[neighbours] == partition_ids[:, None]).mean() > 0.95


def test_sample_search_has_exact_scores_and_high_recall(spark, large_dir):
    rows = read_stored_rows(large_dir, "embeddings", "vec_id", "embedding")
    actual = sorted(nearest_neighbours(spark, large_dir).collect())
    expected = brute_force_neighbours(
        rows, sorted(vec_id for vec_id, _ in rows if vec_id % 20 == 0), 20
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.93
    vectors = dict(rows)
    dot_products = [
        math.sumprod(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(dot_products, abs=1e-14)


def test_single_probe_has_high_recall_on_clustered_vectors(spark):
    rows = list(enumerate(generate_clustered_vectors(1600).tolist()))
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    index = build_index(vectors_df, 8, sample_size=800)
    queries_df = vectors_df.filter("vec_id < 40")
    assert index.sizes.sum() == 1600 and index.sizes.max() < 260
    actual = search(index, queries_df, 5, probes=1).collect()
    measured_recall = recall(actual, brute_force_neighbours(rows, range(40), 5))
    assert measured_recall > 0.85
    assert recall_by_probes(index, queries_df, 5)[0] == pytest.approx(measured_recall)


def test_exhaustive_search_in_small_blocks_matches_brute_force_tie_order(spark):
    points = (
        generate_clustered_vectors(300) * np.linspace(0.1, 9, 300, dtype="f")[:, None]
    )
    points[::3] = points[299]
    rows = list(enumerate(points.tolist()))
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    actual_df = search(
        build_index(vectors_df, 4),
        vectors_df.filter("vec_id % 5 = 0"),
        7,
        4,
        block_rows=25,
    )
    assert sorted(actual_df.collect()) == brute_force_neighbours(
        rows, range(0, 300, 5), 7
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [-1.0, 0.5]), (3, [2.0, 2.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, 4),
        valid_rows[0],
        (3, [1.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    actual_df = search(build_index(vectors_df), vectors_df, 20)
    assert sorted(actual_df.collect()) == brute_force_neighbours(
        valid_rows, [1, 2, 3], 20
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    assert search(build_index(vectors_df), vectors_df, 3).isEmpty()
