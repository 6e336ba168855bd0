"""Score texts with a byte-level context tree weighting model and a unigram baseline.

Both models use the same tokenisation: ASCII-lowercased words followed by an end token. The byte
model terminates each word with a space and uses a line feed as the end token, so the two models'
probabilities are comparable.

The weighted probability of a context tree depends only on how often each byte follows each
context, so training is a distributed count with no pruning. Subtrees are sharded by the last two
context bytes and weighted in separate tasks; only the top two levels, at most 65,535 nodes, are
collected to the driver. Code lengths are computed once per distinct n-gram, not per byte of text.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tacklewise.llm.context_tree import Level, code_lengths
from tacklewise.llm.corpus import get_document_texts
from tacklewise.llm.lookups import (
    MAX_COMMON_UNITS,
    UnitExtractor,
    get_most_frequent,
    count_units,
    sum_unit_values,
)
from tacklewise.llm.ragged import to_list_array, flatten_string_bytes, concat_ranges
from tacklewise.llm.tasks import BatchFunction, Columns, map_shards, columns_to_numpy
from tacklewise.llm.words import split_words
from tacklewise.operators.joins import union_all
from tacklewise.session import Scratch, checkpoint

END_TOKEN = "\n"
CONTEXT_DEPTH = 4
SPLIT_DEPTH, MAX_DEPTH = 2, 6
GRAMS_PER_SHARD = 50_000
SMOOTHING = 0.1

# Longer words are never broadcast, which bounds the byte size of the common-word lookup table.
MAX_COMMON_WORD_BYTES = 64


@dataclass(frozen=True)
class ContextTreeModel:
    """A fitted context tree: all n-gram counts and the tree levels at depths 1 and 0."""

    depth: int
    counts: DataFrame
    top_levels: list[Level]


def fit_context_tree(
    train_df: DataFrame, depth: int = CONTEXT_DEPTH
) -> ContextTreeModel:
    """Fit a model on ``text`` with contexts of up to ``depth`` bytes, treating nulls as empty."""
    if not SPLIT_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from {SPLIT_DEPTH} to {MAX_DEPTH}.")
    counts = checkpoint(count_units(_training_texts(train_df), _ngram_extractor(depth)))

    def aggregate_by_parent(shard: pa.RecordBatch) -> Columns:
        keys, freqs, log_split = _build_subtrees(shard, depth)[-1].sums_by_parent()
        return {
            "key": keys,
            "zeros": freqs[:, 0],
            "ones": freqs[:, 1],
            "log_split": log_split,
        }

    schema = "key long, zeros double, ones double, log_split double"
    partial_sums = _map_subtrees(counts, depth, aggregate_by_parent, schema)
    totals = (
        partial_sums.groupBy("key")
        .sum("zeros", "ones", "log_split")
        .toArrow()
        .sort_by("key")
    )
    keys, zeros, ones, log_split = (column.to_numpy() for column in totals.columns)
    root_children = Level.of_inner_nodes(
        keys, np.stack([zeros, ones], axis=1), log_split
    )
    return ContextTreeModel(depth, counts, root_children.with_ancestors(1))


def context_tree_scores(
    documents: DataFrame, model: ContextTreeModel, common_units: int = MAX_COMMON_UNITS
) -> DataFrame:
    """Return each document's encoded ``n_bytes``, ``bits_per_byte`` and log10 probability ``score``.

    The model is not updated during scoring, so identical texts get the same score. Texts are never
    truncated, a null text is encoded as just the end token, and empty input returns no rows. An
    untrained model uses 8 bits per byte. Null and duplicate ids are handled by
    ``corpus.deduplicate_by_id``, and other columns are ignored. ``common_units`` limits the
    broadcast size and does not affect the result.
    """
    depth = model.depth
    top_levels = documents.sparkSession.sparkContext.broadcast(model.top_levels)

    def score_shard(shard: pa.RecordBatch) -> Columns:
        query_ngrams = np.sort(shard["unit"].filter(shard["count"].is_null()))
        levels = _build_subtrees(shard.drop_null(), depth) + top_levels.value
        return {"unit": query_ngrams, "value": code_lengths(query_ngrams, levels)}

    with Scratch(documents.sparkSession) as scratch:

        def compute_code_lengths(ngrams: DataFrame) -> DataFrame:
            query_ngrams = scratch.store(ngrams.select("unit").distinct())
            combined = union_all([model.counts, query_ngrams])
            return scratch.store(
                _map_subtrees(combined, depth, score_shard, "unit long, value double")
            )

        common = compute_code_lengths(get_most_frequent(model.counts, common_units))
        bits = sum_unit_values(
            get_document_texts(documents),
            _ngram_extractor(depth),
            common,
            compute_code_lengths,
            scratch,
        )
        return checkpoint(
            bits.selectExpr(
                "doc_id",
                "n_units AS n_bytes",
                "total / n_units AS bits_per_byte",
                "-total * log10(2) AS score",
            )
        )


def word_count_scores(
    documents: DataFrame, train_df: DataFrame, common_units: int = MAX_COMMON_UNITS
) -> DataFrame:
    """Score documents with a unigram baseline fitted on ``train_df``, with add-0.1 smoothing.

    Out-of-vocabulary tokens share one extra vocabulary entry. Returns each document's ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` and log10 probability ``base_score``.
    Edge cases are handled as in ``context_tree_scores``.
    """
    extractor = UnitExtractor("string", _tokenise)
    with Scratch(documents.sparkSession) as scratch:
        counts = scratch.store(count_units(_training_texts(train_df), extractor))
        train_tokens, vocab_size = counts.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        oov_log_prob = math.log10(
            SMOOTHING / (train_tokens + SMOOTHING * (vocab_size + 1))
        )
        gain_exprs = ("unit", f"log10(1 + count / {SMOOTHING}D) AS value")

        short_words = counts.filter(f"octet_length(unit) <= {MAX_COMMON_WORD_BYTES}")
        common = get_most_frequent(short_words, common_units).selectExpr(*gain_exprs)
        texts = get_document_texts(documents)
        gains = sum_unit_values(
            texts, extractor, common, lambda _: counts.selectExpr(*gain_exprs), scratch
        )
        return checkpoint(
            gains.selectExpr(
                "doc_id",
                "n_units AS n_tokens",
                "n_valued AS n_known",
                f"{train_tokens}L AS train_tokens",
                f"n_units * {oov_log_prob!r}D + total AS base_score",
            )
        )


def _training_texts(train_df: DataFrame) -> DataFrame:
    return train_df.selectExpr("coalesce(string(text), '') AS text")


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts.cast(pa.string())))
    tokens = pa.concat_arrays([words, pa.array([END_TOKEN])])
    indices = np.insert(np.arange(len(words)), offsets[1:], len(words))
    return tokens.take(indices), offsets + np.arange(len(offsets))


def _ngram_extractor(depth: int) -> UnitExtractor:
    """Build an extractor of ``depth + 1``-byte n-grams. Texts are left-padded with end tokens."""

    def extract_ngrams(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        encoded = pc.binary_join(to_list_array(*_tokenise(texts)), " ")
        content, offsets = flatten_string_bytes(
            pc.binary_join_element_wise(END_TOKEN * depth, encoded, "")
        )
        byte_windows = np.ndarray(
            len(content), "<i8", np.pad(content, (0, 8)), strides=1
        )
        incomplete_starts = concat_ranges(
            offsets[1:] - depth, np.full(len(texts), depth)
        )
        ngrams = np.delete(byte_windows, incomplete_starts)
        ngrams &= 256 ** (depth + 1) - 1
        return pa.array(ngrams), offsets - depth * np.arange(len(offsets))

    return UnitExtractor("long", extract_ngrams)


def _map_subtrees(
    ngrams: DataFrame, depth: int, func: BatchFunction, schema: str
) -> DataFrame:
    """Shard n-grams by their last two context bytes and apply ``func`` to each shard."""
    shard_key = f"shiftright(unit, {8 * (depth - SPLIT_DEPTH)}) & 65535"
    return map_shards(
        ngrams, shard_key, ngrams.count() // GRAMS_PER_SHARD + 1, func, schema
    )


def _build_subtrees(counts: pa.RecordBatch, depth: int) -> list[Level]:
    leaves = Level.of_leaves(*columns_to_numpy(counts, "unit", "count"), depth)
    return leaves.with_ancestors(depth - SPLIT_DEPTH)
