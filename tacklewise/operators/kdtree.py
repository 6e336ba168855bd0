"""The k-d tree used by ``neighbours`` for leaf lookup, radius and nearest-neighbour searches.

Distances are squared Euclidean. NaN query coordinates are treated as missing and contribute 0.
"""

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 256
QUERIES_PER_BLOCK = 4096

# Bounding box and point distances round differently. This avoids pruning points exactly at a limit.
BOX_TOLERANCE_FACTOR = 1 + 1e-9


class Node(NamedTuple):
    """A tree node whose box spans ``low`` to ``high`` along ``axis`` and is split at ``cut``.

    Its children are the nodes ``first_child`` and ``first_child + 1``. A leaf has all defaults.
    """

    first_child: int = 0
    axis: int = 0
    cut: float = 0.0
    low: float = 0.0
    high: float = 0.0


class KdTree:
    """A k-d tree that splits nodes at the mean of the axis with the highest weighted variance."""

    def __init__(
        self,
        points: np.ndarray,
        weights: np.ndarray,
        leaf_size: int,
        min_leaf_size: int = 1,
    ):
        axes = np.arange(points.shape[1])
        queue = deque(
            [(points, np.full(len(axes), -np.inf), np.full(len(axes), np.inf))]
        )
        nodes = []
        while queue:
            node_points, low, high = queue.popleft()
            means = node_points.mean(axis=0)
            is_above = node_points >= means
            can_split = (
                np.minimum(is_above.sum(axis=0), (~is_above).sum(axis=0))
                >= min_leaf_size
            )
            if len(node_points) <= leaf_size or not can_split.any():
                nodes.append(Node())
                continue
            axis = np.where(can_split, node_points.var(axis=0) * weights, -1).argmax()
            first_child = len(nodes) + len(queue) + 1
            nodes.append(Node(first_child, axis, means[axis], low[axis], high[axis]))
            queue.append(
                (
                    node_points[~is_above[:, axis]],
                    low,
                    np.where(axes == axis, means, high),
                )
            )
            queue.append(
                (
                    node_points[is_above[:, axis]],
                    np.where(axes == axis, means, low),
                    high,
                )
            )
        self.first_child, self.axis, self.cut, self.low, self.high = map(
            np.array, zip(*nodes)
        )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        nodes = np.zeros(len(points), dtype=np.int32)
        while len(active_rows := np.flatnonzero(self.first_child[nodes])):
            node = nodes[active_rows]
            is_above = points[active_rows, self.axis[node]] >= self.cut[node]
            nodes[active_rows] = self.first_child[node] + is_above
        return nodes

    def other_leaves_within(
        self, points: np.ndarray, max_distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (row, leaf, distance) arrays for leaves in range of each point, except its own."""
        row = np.arange(len(points))
        node = np.zeros_like(row)
        distance = np.zeros(len(row))
        leaf_matches = [(row[:0], node[:0], distance[:0])]
        while len(row):
            is_leaf = self.first_child[node] == 0
            leaf_matches.append((row[is_leaf], node[is_leaf], distance[is_leaf]))
            row = row[~is_leaf]
            node = node[~is_leaf]
            distance = distance[~is_leaf]

            # The near child inherits its parent's distance. For the far child, the offset to the
            # splitting plane replaces the offset to the parent's box along this axis.
            value = points[row, self.axis[node]]
            split_value = self.cut[node]
            child = self.first_child[node]
            box_offset = value - np.clip(value, self.low[node], self.high[node])
            far_distance = distance + np.nan_to_num(
                (value - split_value) ** 2 - box_offset**2
            )
            is_above = value >= split_value
            far_in_range = far_distance <= BOX_TOLERANCE_FACTOR * max_distances[row]
            row = np.concatenate([row, row[far_in_range]])
            node = np.concatenate([child + is_above, (child + ~is_above)[far_in_range]])
            distance = np.concatenate([distance, far_distance[far_in_range]])
        row, node, distance = map(np.concatenate, zip(*leaf_matches))
        is_other_leaf = node != self.leaf_of(points)[row]
        return row[is_other_leaf], node[is_other_leaf], distance[is_other_leaf]


def nearest(
    points: np.ndarray, queries: np.ndarray, count: int, max_distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indices of each query's ``count`` nearest points, nearest first.

    Ties go to the lower index. If too few points are within a query's maximum distance, its
    remaining indices are padded with ``len(points)``.
    """
    tree = KdTree(points, np.isfinite(queries).mean(axis=0), LEAF_SIZE)
    indices_by_leaf = dict(_group_indices_by_label(tree.leaf_of(points)))
    distances = np.repeat(max_distances[:, None], count, axis=1)
    indices = np.full(distances.shape, len(points))

    def search_leaf(leaf: int, rows: np.ndarray) -> None:
        """Replace each query's farthest neighbour until the leaf has no better candidate."""
        candidate_distances = _pairwise_distances(
            queries[rows], points[indices_by_leaf[leaf]]
        )
        while len(rows):
            best_idx = candidate_distances.argmin(axis=1)
            best_dist = candidate_distances.min(axis=1)
            worst_dist = distances[rows, -1]
            wins_tie = (best_dist == worst_dist) & (
                indices_by_leaf[leaf][best_idx] < indices[rows, -1]
            )
            is_better = (best_dist < worst_dist) | wins_tie & (best_dist < np.inf)
            rows = rows[is_better]
            candidate_distances = candidate_distances[is_better]
            best_idx = best_idx[is_better]
            distances[rows, -1], indices[rows, -1] = (
                best_dist[is_better],
                indices_by_leaf[leaf][best_idx],
            )
            candidate_distances[np.arange(len(rows)), best_idx] = np.inf
            order = (rows[:, None], np.lexsort([indices[rows], distances[rows]]))
            distances[rows], indices[rows] = distances[order], indices[order]

    query_leaves = tree.leaf_of(queries)
    for leaf, rows in _group_indices_by_label(query_leaves):
        for block in split_into_blocks(rows):
            search_leaf(leaf, block)
    for block in split_into_blocks(query_leaves.argsort(kind="stable")):
        rows, leaves, leaf_distances = tree.other_leaves_within(
            queries[block], distances[block, -1]
        )
        for leaf, match_indices in _group_indices_by_label(leaves):
            query_indices = block[rows[match_indices]]
            search_leaf(
                leaf,
                query_indices[
                    leaf_distances[match_indices]
                    <= BOX_TOLERANCE_FACTOR * distances[query_indices, -1]
                ],
            )
    return distances, indices


def split_into_blocks(indices: np.ndarray) -> list[np.ndarray]:
    """Split ``indices`` into blocks to bound the size of intermediate arrays."""
    return np.split(indices, range(QUERIES_PER_BLOCK, len(indices), QUERIES_PER_BLOCK))


def _group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a (label, indices) pair for each distinct label."""
    order = labels.argsort(kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels, np.split(order, starts[1:]))


def _pairwise_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Sum squared differences axis by axis, so a pair's distance is identical in any leaf."""
    distances = np.zeros((len(queries), len(points)))
    for query_coords, point_coords in zip(queries.T, points.T):
        distances += np.fmax(np.square(query_coords[:, None] - point_coords), 0)
    return distances
