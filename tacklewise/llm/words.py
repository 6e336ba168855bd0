"""Split batches of texts into words, and compute 64-bit hashes of words and word spans."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tacklewise.llm.ragged import list_offsets, lengths_to_offsets

# Words are delimited by ASCII whitespace.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

HASH_BASE = 0x9E3779B97F4A7C15


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all ``WORD_PATTERN`` matches and per-text offsets. ``texts`` must not contain nulls."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    return (
        parts.flatten().filter(is_word),
        lengths_to_offsets(is_word)[list_offsets(parts)],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a hash per word that is stable across tasks. Each distinct word is hashed once."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    return hash_values(encoded.dictionary).take(encoded.indices)


def hash_values(values: pa.BinaryArray) -> np.ndarray:
    byte_strings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def hash_word_spans(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a polynomial hash of each word span, independent of its position in the batch."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(HASH_BASE, len(hashes)), out=prefix_sums[1:])
    inverse_powers = _powers(pow(HASH_BASE, -1, 2**64), len(hashes))
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
