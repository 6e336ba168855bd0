"""Represent documents as sorted sets of 64-bit tokens, one per distinct shingle, rarest first.

A token's high bits encode the corpus frequency of the shingle's words; the low 56 bits are a hash
of the shingle. A similarity join returns the same result under any global token order. This order
keeps common phrases out of each set's prefix.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tacklewise.llm.ragged import (
    differs_from_previous,
    lengths_to_offsets,
    concat_ranges,
)
from tacklewise.llm.tasks import compute_histogram
from tacklewise.llm.words import hash_word_spans, split_words, hash_words

WORD_HASH_BUCKETS = 2**18
HASH_BITS = 56
MAX_LOG_FREQUENCY = 127


def compute_word_log_frequencies(texts: DataFrame) -> np.ndarray:
    """Return log2 word counts across all ``texts`` as a fixed-size hash table."""

    def get_buckets(batch: pa.RecordBatch) -> np.ndarray:
        return _hash_buckets(_lower_case_hashes(batch["text"])[0])

    return np.log2(
        compute_histogram(texts.select("text"), get_buckets, WORD_HASH_BUCKETS) + 1
    ).astype(np.uint8)


def build_shingle_sets(
    texts: pa.Array, shingle_words: int, log_frequencies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle tokens of ``texts`` and each text's offsets into them.

    Texts are ASCII-lowercased. A text with fewer than ``shingle_words`` words produces one shingle,
    and a text with no words produces none.
    """
    hashes, word_offsets = _lower_case_hashes(texts)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = concat_ranges(word_offsets[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)

    prefix_sums = lengths_to_offsets(log_frequencies[_hash_buckets(hashes)])
    freq_bits = np.minimum(
        3 * (prefix_sums[ends] - prefix_sums[starts]) // shingle_words,
        MAX_LOG_FREQUENCY,
    )
    shingle_hashes = hash_word_spans(hashes, starts, ends) >> np.uint64(64 - HASH_BITS)
    tokens = freq_bits << HASH_BITS | shingle_hashes.view(np.int64)

    offsets = lengths_to_offsets(shingle_counts)
    for text_tokens in np.split(tokens, offsets[1:-1]):
        text_tokens.sort()
    is_first = differs_from_previous(tokens)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return tokens[is_first], lengths_to_offsets(is_first)[offsets]


def _lower_case_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    return hash_words(words), offsets


def _hash_buckets(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (WORD_HASH_BUCKETS - 1)
