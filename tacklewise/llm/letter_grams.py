"""Convert texts to sparse TF-IDF vectors of hashed letter n-grams."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tacklewise.llm.ragged import (
    differs_from_previous,
    lengths_to_offsets,
    segment_sums,
)

FEATURE_BITS = 15
NUM_FEATURES = 2**FEATURE_BITS
MAX_NGRAM_LENGTH = 3
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Process texts in small slices so that the intermediate arrays fit in the CPU cache.
SLICE_BYTES = 2**16


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix: row n spans ``offsets[n]:offsets[n + 1]`` of ``features`` and ``values``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Return the product of this matrix and the transpose of ``dense``."""
        products = [
            segment_sums(self.values * row.take(self.features), self.offsets)
            for row in dense
        ]
        return np.stack(products, axis=1)


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the n-grams in each text. Null texts and texts without letters produce empty rows.

    Letters are lower-cased, and each run of non-letters counts as one word boundary.
    """
    padded = pc.binary_join_element_wise(
        " ", texts.cast(pa.string()).fill_null(""), " ", ""
    )
    starts = lengths_to_offsets(pc.binary_length(padded).to_numpy())[:-1]
    split_indices = np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1
    slice_counts = map(
        _count_slice_ngrams,
        np.split(padded.to_numpy(zero_copy_only=False), split_indices),
    )
    features, counts, lengths = map(np.concatenate, zip(*slice_counts, strict=True))
    return SparseRows(features.astype(np.intp), counts, lengths_to_offsets(lengths))


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with sublinear term frequency scaling."""
    weights = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.features]
    norms = np.sqrt(segment_sums(weights * weights, counts.offsets))
    weights /= np.repeat(norms, np.diff(counts.offsets))
    return SparseRows(counts.features, weights, counts.offsets)


def _count_slice_ngrams(
    padded: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return feature indices, counts and the number of features per text for space-padded texts."""
    codes = _letter_codes().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    keep_mask = (codes > 0) | differs_from_previous(codes)
    keep_mask[starts] = True
    codes = codes.compress(keep_mask)
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int32)

    row_bases = np.arange(len(padded) + 1, dtype=np.uint32) << FEATURE_BITS
    rows = np.repeat(row_bases[:-1], lengths)
    hashes = np.zeros_like(codes)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        count = max(len(codes) - offset, 0)
        hashes = (
            hashes[:count] >> 7 ^ hashes[:count] ^ codes[offset:] + 1
        ) * HASH_MULTIPLIER
        keys.append(rows[:count] | hashes >> 32 - FEATURE_BITS)
        keys[-1] = (
            keys[-1][rows[:count] == rows[offset:]]
            if offset
            else keys[-1].compress(codes > 0)
        )

    keys = np.concatenate(keys)
    keys.sort()
    run_starts = np.flatnonzero(differs_from_previous(keys))
    counts = np.diff(run_starts, append=len(keys))
    keys = keys[run_starts]
    return keys & NUM_FEATURES - 1, counts, np.diff(np.searchsorted(keys, row_bases))


@cache
def _letter_codes() -> np.ndarray:
    """Build a code point lookup table that maps letters to lower case and non-letters to 0."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    letters = np.flatnonzero(np.strings.isalpha(characters))
    codes = np.zeros(len(characters), np.uint32)
    codes[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return codes
