"""Encode texts as token ids using a ``tokenizers`` vocabulary file.

A corpus consists mostly of repeated words, so texts are split into chunks at boundaries that no
token can span. Each worker caches the results and calls the tokenizer only on cache misses.
"""

import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tacklewise.llm.corpus import get_document_texts
from tacklewise.llm.ragged import (
    to_binary_array,
    flatten_string_bytes,
    lengths_to_offsets,
)
from tacklewise.llm.tasks import Columns, map_batches
from tacklewise.llm.words import hash_values

# In DataFrames, ``ids`` is a binary column of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

REMEMBERED_BYTES = 24 * 2**20
CHUNKS_PER_CALL = 512

# Chunking is disabled if it changes how the tokenizer encodes this text.
PROBE_TEXT = "It's 1,024.5 of the cat's,  e.g. Zoë's!? \n\n x.\n\ty\xa0 \u2003z \u0301 (a) да  . "
PROBE_TEXT += string.ascii_uppercase

# Bytes that can start a whitespace character in UTF-8.
WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
LETTER_MASK = np.array([bytes([byte]).isalpha() for byte in range(256)])
PUNCTUATION_MASK = np.isin(np.arange(256), list(b"!#$%&*,.:;?"))


class Encoder:
    """Encodes batches of texts. Special token strings are treated as ordinary text."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.post_processor = None
        self.greatest_id = max(self.tokenizer.get_vocab().values())
        self._memory = _ChunkCache()
        probe_ids, lowercase_ids = (
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in (PROBE_TEXT, PROBE_TEXT.encode().lower().decode())
        )
        self._ignores_case = probe_ids == lowercase_ids
        self._cuts_texts = True
        self._cuts_texts = self.encode(pa.array([PROBE_TEXT]), 0)[0].tolist() == [
            *probe_ids,
            0,
        ]
        self._memory = _ChunkCache()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, appending ``end_id`` to each text."""
        content, text_offsets = flatten_string_bytes(
            pc.ascii_lower(texts) if self._ignores_case else texts
        )
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._cuts_texts:
            is_boundary[:-2] = (
                content[:-1] == ord(" ")
            ) & ~WHITESPACE_LEAD_BYTE_MASK.take(content[1:])
            before_punctuation = np.flatnonzero(PUNCTUATION_MASK.take(content[1:]))
            is_boundary[
                before_punctuation[LETTER_MASK[content[before_punctuation]]] + 1
            ] = True
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)

        encoded = self._memory.ids_of(
            to_binary_array(content, chunk_offsets), self._encode_chunks
        )
        id_bytes, byte_offsets = flatten_string_bytes(encoded)
        ids = id_bytes.view(ID_TYPE)
        offsets = (
            byte_offsets[np.searchsorted(chunk_offsets, text_offsets)]
            // ID_TYPE.itemsize
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_chunks(self, chunks: pa.BinaryArray) -> pa.BinaryArray:
        """Tokenize the chunks and return the token ids of each.

        A space-prefixed word encodes the same regardless of what precedes it, so it is appended to
        the previous chunk. The tokenizer is twice as fast on a few long strings as on many short ones.
        """
        content, offsets = flatten_string_bytes(chunks)
        first_bytes = content[offsets[:-1]]
        second_bytes = content[offsets[:-1] + (np.diff(offsets) > 1)]
        can_merge = (
            self._cuts_texts
            & (first_bytes == ord(" "))
            & ~WHITESPACE_LEAD_BYTE_MASK[second_bytes]
        )
        can_merge[0] = False
        group_starts = np.flatnonzero(~can_merge)
        strings = (
            to_binary_array(content, offsets[[*group_starts, -1]])
            .cast(pa.string())
            .to_pylist()
        )
        encoding = self.tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )

        chunk_starts = lengths_to_offsets(
            pc.utf8_length(chunks.cast(pa.string())).to_numpy()
        )
        token_starts = chunk_starts[group_starts][np.fromiter(encoding.word_ids, int)]
        token_starts += np.fromiter(map(itemgetter(0), encoding.offsets), int)
        return to_binary_array(
            np.fromiter(encoding.ids, ID_TYPE),
            np.searchsorted(token_starts, chunk_starts),
        )


class _ChunkCache:
    """Size-bounded token id cache. Keeps the first chunks seen, as they are likely the most frequent."""

    def __init__(self):
        self.chunks = self.ids = pa.array([b""])
        self.sorted_hashes = hash_values(self.chunks)
        self.by_hash = np.zeros(1, np.int32)

    def ids_of(self, chunks: pa.BinaryArray, encode: Callable) -> pa.BinaryArray:
        """Return the token ids of each chunk, calling ``encode`` on cache misses."""
        dict_encoded = chunks.dictionary_encode()
        distinct_chunks = dict_encoded.dictionary
        hashes = hash_values(dict_encoded.dictionary)
        order = np.argsort(hashes)
        cache_indices = np.empty(len(distinct_chunks), np.int32)
        positions = np.searchsorted(self.sorted_hashes, hashes[order])
        cache_indices[order] = self.by_hash.take(positions, mode="clip")
        is_miss = pc.not_equal(self.chunks.take(cache_indices), distinct_chunks)

        ids = self.ids.take(cache_indices)
        misses = distinct_chunks.filter(is_miss)
        if len(misses):
            batch_starts = range(0, len(misses), CHUNKS_PER_CALL)
            new_ids = pa.concat_arrays(
                [encode(misses.slice(start, CHUNKS_PER_CALL)) for start in batch_starts]
            )
            ids = pc.replace_with_mask(ids, is_miss, new_ids)
            self._remember(misses, hashes.compress(is_miss), new_ids)
        return ids.take(dict_encoded.indices)

    def _remember(
        self, chunks: pa.BinaryArray, hashes: np.ndarray, ids: pa.BinaryArray
    ) -> None:
        if (
            sum(array.nbytes for array in (self.chunks, self.ids, chunks, ids))
            <= REMEMBERED_BYTES
        ):
            order = np.argsort(hashes)
            positions = np.searchsorted(self.sorted_hashes, hashes[order])
            self.sorted_hashes = np.insert(self.sorted_hashes, positions, hashes[order])
            self.by_hash = np.insert(self.by_hash, positions, len(self.chunks) + order)
            self.chunks = pa.concat_arrays([self.chunks, chunks])
            self.ids = pa.concat_arrays([self.ids, ids])


@dataclass(frozen=True)
class _EncoderCache:
    """Broadcast value that caches a worker's encoder only for as long as its tasks use it."""

    definition: str

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.definition)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a getter for the worker-local encoder.

    The tokenizer file does not need to exist on the executors.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_cache = spark.sparkContext.broadcast(_EncoderCache(tokenizer_json))
    return lambda: broadcast_cache.value.encoder


def encode_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Return each document's ``doc_id`` and token ``ids``, terminated by ``end_id``.

    Null text is treated as empty.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = to_binary_array(*get_encoder().encode(batch["text"], end_id))
        return {"doc_id": batch["doc_id"], "ids": ids}

    return map_batches(
        get_document_texts(documents), encode_batch, "doc_id long, ids binary"
    )
