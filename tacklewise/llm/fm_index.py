"""An FM-index over one shard of word sequences, with vectorised multi-pattern search.

The index stores neither the words nor their suffix array. It stores the Burrows-Wheeler transform
as packed bits in a wavelet tree, plus two compact arrays in suffix order: the longest common prefix
(LCP) with the previous suffix, in words, and the suffix's owner id. Matching statistics follow
Ohlebusch et al., "Computing matching statistics and maximal exact matches on compressed full-text
indexes" (2010).
"""

import numpy as np

from tacklewise.llm.ragged import differs_from_previous, lengths_to_offsets


class BitVector:
    """A packed bit vector with constant-time rank queries (number of ones before a position)."""

    LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.ones_before_word = lengths_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - self.ones_before_word[-1]

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        ones_in_word = np.bitwise_count(
            self.words[word_idx] & self.LOW_BITS[positions & 63]
        )
        return self.ones_before_word[word_idx] + ones_in_word


class WaveletTree:
    """A wavelet tree for symbol rank queries, with one bit vector per level.

    Uses the wavelet matrix layout: all zeros in a level go left, so nodes need no pointers.
    """

    def __init__(self, symbols: np.ndarray):
        alphabet = np.arange(symbols.max() + 1)
        self.levels = []
        for shift in reversed(range(int(alphabet[-1]).bit_length())):
            is_bit_set = (symbols & (1 << shift)) > 0
            self.levels.append((1 << shift, BitVector(is_bit_set)))
            symbols = np.concatenate(
                [symbols.compress(~is_bit_set), symbols.compress(is_bit_set)]
            )
        self.leaf_starts = self._descend(alphabet, np.zeros_like(alphabet))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._descend(symbols, positions) - self.leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for mask, level in self.levels:
            ones = level.ones_before(positions)
            positions = np.where(symbols & mask, level.zeros + ones, positions - ones)
        return positions


class RangeMinTree:
    """A segment tree for range-minimum queries on an integer array, in binary heap layout."""

    def __init__(self, values: np.ndarray):
        self.leaves = 1 << len(values).bit_length()
        self.nothing = np.iinfo(values.dtype).max
        self.nodes = np.full(2 * self.leaves, self.nothing, values.dtype)
        self.nodes[self.leaves : self.leaves + len(values)] = values
        width = self.leaves
        while width > 1:
            children = self.nodes[width : 2 * width]
            width //= 2
            self.nodes[width : 2 * width] = np.minimum(children[::2], children[1::2])

    def any_below(
        self, low: np.ndarray, high: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return whether each range ``[low, high)`` contains a value less than its bound."""
        found = np.zeros(len(low), bool)
        query_idx = np.arange(len(low))
        low = low + self.leaves
        high = high + self.leaves
        active = low < high
        while active.any():
            query_idx = query_idx[active]
            low = low[active]
            high = high[active]
            endpoint_hit = (
                np.minimum(self.nodes[low], self.nodes[high - 1]) < bounds[query_idx]
            )
            found[query_idx] = endpoint_hit
            low, high = (low + 1) >> 1, high >> 1
            active = (low < high) & ~endpoint_hit
        return found

    def nearest_below(
        self, starts: np.ndarray, bounds: np.ndarray, step: int
    ) -> np.ndarray:
        """Find the nearest position in direction ``step`` whose value is less than the bound.

        Such a position must exist.
        """
        nodes = starts + self.leaves
        near_child = int(step < 0)
        active = np.flatnonzero(self.nodes[nodes] >= bounds)
        while len(active):
            adjacent = nodes[active] + step
            nodes[active] = adjacent >> ((adjacent & 1) == near_child)
            active = active[self.nodes[nodes[active]] >= bounds[active]]
        active = np.flatnonzero(nodes < self.leaves)
        while len(active):
            child = 2 * nodes[active] + near_child
            nodes[active] = child + step * (self.nodes[child] >= bounds[active])
            active = active[nodes[active] < self.leaves]
        return nodes - self.leaves


class FMIndex:
    """An index over sequences of positive symbols. Each sequence has a small integer owner id."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray):
        text = np.insert(symbols, offsets[1:], 0)
        suffixes, lcp = _build_suffix_array(text)
        self.size = len(text)
        self.smaller_symbols = lengths_to_offsets(np.bincount(text))
        self.transform = WaveletTree(text[suffixes - 1])
        self.owners = RangeMinTree(
            np.repeat(_downcast_ints(owners), np.diff(offsets) + 1)[suffixes]
        )
        self.common = RangeMinTree(_downcast_ints(np.concatenate([[-1], lcp, [-1]])))

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        owner_limits: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each pattern.

        A pattern is ``symbols[start:end]`` and only matches sequences whose owner id is less than
        its entry in ``owner_limits``. Patterns are scanned right to left: backward search prepends
        the next symbol to the match, and on failure the match is truncated from the right.
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        zeros = np.zeros(len(starts), np.int64)
        state = np.stack(
            [ends - 1, starts, owner_limits, zeros, zeros + self.size, zeros]
        )
        while (state := state.compress(state[0] >= state[1], axis=1)).size:
            pos, _, limit, low, high, length = state
            symbol = symbols[pos]
            next_range = self.smaller_symbols[symbol] + self.transform.rank(
                symbol, state[3:5]
            )
            can_extend = self.owners.any_below(*next_range, limit)
            np.copyto(state[3:5], next_range, where=can_extend)
            length += can_extend
            match_lengths[pos] = length
            retry = ~can_extend & (length > 0)
            low[retry], high[retry], length[retry] = self._cut_back(
                low[retry], high[retry]
            )
            pos -= ~retry
        return match_lengths

    def _cut_back(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the suffix range and prefix length of each match's parent LCP interval.

        This corresponds to the longest prefix that occurs more often than the match itself.
        """
        tree = self.common
        length = np.maximum(
            tree.nodes[tree.leaves + low], tree.nodes[tree.leaves + high]
        )
        return (
            tree.nearest_below(low, length, -1),
            tree.nearest_below(high, length, 1),
            length,
        )


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array using prefix doubling.

    Each 0 is treated as a unique sequence terminator, so the longest sequence bounds the number
    of rounds.
    """
    size = len(text)
    keys = np.where(text == 0, np.arange(size), text.astype(np.int64) + size)
    rounds = []
    while True:
        suffixes = np.argsort(keys)
        is_new_key = differs_from_previous(keys[suffixes])
        if is_new_key.all():
            break
        ranks = np.empty(size, np.int32)
        ranks[suffixes] = np.cumsum(is_new_key, dtype=np.int32)
        width = 1 << len(rounds)
        rounds.append((width, ranks))
        keys = ranks.astype(np.int64) << 32
        keys[:-width] |= ranks[width:]

    lcp = np.zeros(size - 1, np.int64)
    for width, ranks in reversed(rounds):
        lcp += width * (ranks[suffixes[:-1] + lcp] == ranks[suffixes[1:] + lcp])
    return suffixes, lcp


def _downcast_ints(values: np.ndarray) -> np.ndarray:
    """Cast ``values`` to the smallest signed integer type whose maximum exceeds all of them."""
    return values.astype(np.min_scalar_type(-int(values.max()) - 2))
