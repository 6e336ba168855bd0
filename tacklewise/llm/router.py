"""Learn a partitioning of a vector space from a bounded sample.

The sample's k-nearest-neighbour graph is split into balanced partitions with few cut edges. A small
classifier is then trained on the partition labels so that it can route any vector. This follows
Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions for nearest neighbor search" (2020).
"""

from dataclasses import dataclass, replace

import numpy as np

GRAPH_NEIGHBOURS = 15
ROWS_PER_MATMUL = 512
SMOOTHING_STEPS = 30
SWAP_ROUNDS = 10

HIDDEN_UNITS = 128
TRAINING_STEPS = 800
TRAINING_BATCH_SIZE = 256
LEARNING_RATE = 0.1
MOMENTUM = 0.9
SEED = 7
BALANCING_STEPS = 50
BALANCING_RATE = 0.05


@dataclass(frozen=True)
class Router:
    """An MLP with one hidden layer that maps an L2-normalised vector to partition logits."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def partitions(self) -> int:
        return len(self.output_bias)

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(-self.layers(l2_normalise(vectors))[1], axis=1, stable=True)

    def layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(inputs @ self.hidden + self.hidden_bias, 0)
        return activations, activations @ self.output + self.output_bias


def fit_router(sample: np.ndarray, num_partitions: int) -> Router:
    """Fit a router on ``sample``, which must have at least ``num_partitions`` rows."""
    points = l2_normalise(sample).astype(np.float32)
    neighbours = build_knn_graph(points, min(GRAPH_NEIGHBOURS, len(points) - 1))
    labels = balanced_partition(points, neighbours, num_partitions)
    # Use soft labels that include the neighbours' partitions, since a search looks for neighbours.
    votes = np.column_stack([labels, labels[neighbours]])
    targets = np.zeros((len(points), num_partitions), np.float32)
    np.add.at(targets, (np.arange(len(points))[:, None], votes), 1 / votes.shape[1])
    return _balance_router(_train(points, targets), points)


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def build_knn_graph(points: np.ndarray, count: int) -> np.ndarray:
    """Return each point's ``count`` nearest neighbours by inner product, excluding itself."""
    neighbours = []
    for start in range(0, len(points), ROWS_PER_MATMUL):
        similarities = points[start : start + ROWS_PER_MATMUL] @ points.T
        np.fill_diagonal(similarities[:, start:], -np.inf)
        neighbours.append(
            np.argpartition(-similarities, count, axis=1)[:, :count].copy()
        )
    return np.concatenate(neighbours)


def balanced_partition(
    points: np.ndarray, neighbours: np.ndarray, num_parts: int
) -> np.ndarray:
    """Assign partition labels by recursive graph bisection. Sizes differ by at most one."""
    sources = np.repeat(np.arange(len(points)), neighbours.shape[1])
    edges = np.stack([sources, neighbours.ravel()])
    return _split(points, np.hstack([edges, edges[::-1]]), num_parts)


def _split(points: np.ndarray, edges: np.ndarray, num_parts: int) -> np.ndarray:
    labels = np.zeros(len(points), int)
    if num_parts > 1:
        half = num_parts // 2
        is_upper = _bisect(points, edges, len(points) * half // num_parts)
        for mask, first_label, count in (
            (~is_upper, 0, half),
            (is_upper, half, num_parts - half),
        ):
            subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
            labels[mask] = first_label + _split(points[mask], subgraph_edges, count)
    return labels


def _bisect(points: np.ndarray, edges: np.ndarray, lower_size: int) -> np.ndarray:
    """Run spectral bisection from the first principal component, then refine with local swaps."""
    degrees = np.bincount(edges[0], minlength=len(points)) + 1

    def smooth(values: np.ndarray) -> np.ndarray:
        return (values + np.bincount(edges[0], values[edges[1]], len(points))) / degrees

    def is_upper(values: np.ndarray) -> np.ndarray:
        return values.argsort(stable=True).argsort() >= lower_size

    centred = points - points.mean(axis=0)
    scores = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
    for _ in range(SMOOTHING_STEPS):
        scores = smooth(scores - scores.mean())
        scores /= np.abs(scores).max() or 1
    for _ in range(SWAP_ROUNDS):
        scores = (scores + smooth(np.where(is_upper(scores), 1.0, -1.0))) / 2
    return is_upper(scores)


def _train(points: np.ndarray, targets: np.ndarray) -> Router:
    """Minimise the cross-entropy by stochastic gradient descent with momentum."""
    rng = np.random.default_rng(SEED)
    weights = [
        rng.standard_normal((points.shape[1], HIDDEN_UNITS), np.float32),
        np.zeros(HIDDEN_UNITS, np.float32),
        np.zeros((HIDDEN_UNITS, targets.shape[1]), np.float32),
        np.zeros(targets.shape[1], np.float32),
    ]
    router = Router(*weights)
    velocities = [np.zeros_like(weight) for weight in weights]
    for step in range(TRAINING_STEPS):
        rows = rng.integers(len(points), size=TRAINING_BATCH_SIZE)
        activations, logits = router.layers(points[rows])
        exps = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = (
            exps / exps.sum(axis=1, keepdims=True) - targets[rows]
        ) / TRAINING_BATCH_SIZE
        deltas = errors @ router.output.T * (activations > 0)
        # Scale up the first layer's gradient to compensate for unit vectors' small components.
        hidden_grad = points.shape[1] * points[rows].T @ deltas
        gradients = [
            hidden_grad,
            deltas.sum(axis=0),
            activations.T @ errors,
            errors.sum(axis=0),
        ]
        for weight, velocity, gradient in zip(
            weights, velocities, gradients, strict=True
        ):
            velocity[:] = MOMENTUM * velocity + gradient
            weight -= LEARNING_RATE * (1 - step / TRAINING_STEPS) * velocity
    return router


def _balance_router(router: Router, points: np.ndarray) -> Router:
    """Adjust the output biases so that predicted partitions are balanced, like the graph's."""
    logits = router.layers(points)[1]
    shifts = np.zeros(router.partitions)
    for _ in range(BALANCING_STEPS):
        sizes = 1 + np.bincount(
            (logits + shifts).argmax(axis=1), minlength=router.partitions
        )
        shifts -= BALANCING_RATE * np.log(sizes / sizes.mean())
    return replace(router, output_bias=router.output_bias + shifts)
