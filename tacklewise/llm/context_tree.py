"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), computed level by level.

Each byte is decomposed into eight binary decisions. Each of the 255 possible decisions has a tree
whose nodes at depth d are the contexts of d preceding bytes.

An *n-gram* is a byte and the ``depth`` preceding bytes, encoded as one little-endian integer. A
node's *key* is its decision followed by its context, most recent byte first, so the parent key is
``key >> 8``.
"""

import math
from dataclasses import dataclass

import numpy as np

from tacklewise.llm.ragged import differs_from_previous


@dataclass(frozen=True)
class Level:
    """The context-tree nodes at one depth, sorted by ascending key.

    ``counts`` holds each node's observed zero and one counts, and ``log_weighted`` the log of their
    weighted probability. ``trust`` is the mixture weight: the fraction of that probability
    contributed by the node's own estimate.
    """

    keys: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    trust: np.ndarray

    @classmethod
    def of_leaves(
        cls, ngrams: np.ndarray, frequencies: np.ndarray, depth: int
    ) -> "Level":
        keys, bits = get_binary_decisions(ngrams, depth)
        keys, nodes = np.unique(keys.ravel(), return_inverse=True)
        flat_counts = np.bincount(
            2 * nodes + bits.ravel(), np.tile(frequencies, 8), 2 * len(keys)
        )
        counts = flat_counts.reshape(-1, 2)
        return cls(keys, counts, kt_log_probability(counts), np.ones(len(keys)))

    @classmethod
    def of_inner_nodes(
        cls, keys: np.ndarray, counts: np.ndarray, log_split: np.ndarray
    ) -> "Level":
        """Mix each node's estimate equally with ``log_split``, the log product of its children."""
        log_kt = kt_log_probability(counts)
        log_total = np.logaddexp(log_kt, log_split)
        return cls(keys, counts, log_total - math.log(2), np.exp(log_kt - log_total))

    def sums_by_parent(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Aggregate these nodes by parent into (possibly partial) inputs for ``of_inner_nodes``."""
        starts = np.flatnonzero(differs_from_previous(self.keys >> 8))
        counts, log_split = (
            np.add.reduceat(x, starts) for x in (self.counts, self.log_weighted)
        )
        return self.keys[starts] >> 8, counts, log_split

    def with_ancestors(self, num_ancestors: int) -> list["Level"]:
        """Return this level followed by the next ``num_ancestors`` levels towards the root."""
        levels = [self]
        for _ in range(num_ancestors):
            levels.append(Level.of_inner_nodes(*levels[-1].sums_by_parent()))
        return levels


def get_binary_decisions(
    ngrams: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return leaf keys and outcome bits, with one row per decision and one column per n-gram."""
    byte, context = np.divmod(ngrams, 256**depth)
    bits_left = np.arange(8, 0, -1)[:, None]
    return ((256 + byte) >> bits_left) << 8 * depth | context, (
        byte >> bits_left - 1
    ) & 1


def kt_log_probability(counts: np.ndarray) -> np.ndarray:
    """Return the natural log of the Krichevsky-Trofimov probability of the zero and one counts."""
    log_numerator = _log_gamma(counts + 0.5).sum(axis=1)
    return log_numerator - _log_gamma(counts.sum(axis=1) + 1) - math.log(math.pi)


def code_lengths(ngrams: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, given levels from leaf to root."""
    keys, bits = get_binary_decisions(ngrams, len(levels) - 1)
    probs = np.full(keys.shape, 0.5)
    for level in levels:
        if len(level.keys):
            nodes = np.searchsorted(level.keys, keys).clip(max=len(level.keys) - 1)
            estimates = (level.counts + 0.5) / (
                level.counts.sum(axis=1, keepdims=True) + 1
            )
            weights = level.trust[nodes] * (level.keys[nodes] == keys)
            probs = weights * estimates[nodes, bits] + (1 - weights) * probs
        keys = keys >> 8
    return -np.log2(probs).sum(axis=0)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct])[inverse]
