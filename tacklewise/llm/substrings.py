"""Deduplicate passages that occur in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic, so data is sharded by content:

1. A window's *anchor* is the minimum hash of its word n-grams, so identical windows have the same
   anchor. Consecutive windows with the same anchor form a *passage*.
2. Passages whose anchor occurs in only one document are skipped. The rest are sharded by anchor.
3. Each shard indexes its passages and queries the index with them. It emits an interval wherever
   the matching statistics against earlier documents reach the window length.

Hashes are only used for routing. Duplicates are identified by exact word matches in the index.

Skewed anchors are salted to spread their passages over several groups. A window with no match in
its own group may have one in another, so it is retried in the next round as its own anchor. For a
given window, only one document per group is carried over, so only a few rounds are needed.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    flatten,
    least,
    lit,
    regexp_extract_all,
    size,
    transform,
    when,
)

from tacklewise.llm.corpus import (
    get_document_texts,
    deduplicate_by_id,
    unique_column_name,
)
from tacklewise.llm.fm_index import FMIndex
from tacklewise.llm.ragged import (
    to_list_array,
    differs_from_previous,
    lengths_to_offsets,
    concat_ranges,
)
from tacklewise.llm.spans import merge_spans
from tacklewise.llm.tasks import Columns, map_batches, map_shards, columns_to_numpy
from tacklewise.llm.words import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    hash_word_spans,
    split_words,
    hash_words,
)
from tacklewise.operators.joins import selective_join, union_all
from tacklewise.session import Scratch, checkpoint, create_report_df

WINDOW_WORDS = 50
SHARD_WORDS = 500_000
GROUP_PASSAGES = 256
MAX_WINDOWS_PER_PASSAGE = 64

# A segment (a row of ``stretches``) is a document, or a slice of one starting at word ``offset``.
SEGMENT_KEY = ["doc_id", "offset"]
PASSAGE_SCHEMA = "doc_id long, offset long, start int, length int, anchor long"
SPAN_SCHEMA = "doc_id long, start long, end long"
SEARCH_RESULT_SCHEMA = f"{SPAN_SCHEMA}, text string"


def find_duplicate_spans(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    shard_words: int = SHARD_WORDS,
    group_passages: int = GROUP_PASSAGES,
) -> DataFrame:
    """Find spans covered by ``window``-word sequences that occur in a document with a smaller id.

    Words are compared without normalisation, and texts are never truncated. Duplicates within a
    document are ignored. Null texts, texts shorter than the window and empty input produce no
    spans. Null and duplicate ids are handled by ``corpus.deduplicate_by_id``, and other columns are
    ignored. ``shard_words`` and ``group_passages`` limit task size and do not affect the result.
    """
    if window < 1 or group_passages < 2:
        raise ValueError(
            "A window needs at least one word and a group at least two passages."
        )
    spark = documents.sparkSession
    stretches = get_document_texts(documents).withColumn("offset", lit(0).cast("long"))
    anchor_words = math.ceil(window / 3)
    max_copies = None
    span_dfs = [create_report_df(spark, [], SPAN_SCHEMA)]
    with Scratch(spark) as scratch:
        while max_copies != 1:
            locate = partial(_locate_passages, window=window, anchor_words=anchor_words)
            passages = scratch.store(map_batches(stretches, locate, PASSAGE_SCHEMA))
            anchors = scratch.store(
                _find_shared_anchors(passages, max_copies, group_passages)
            )
            word_count, max_copies = anchors.selectExpr(
                "sum(words)", "max(groups)"
            ).first()
            if not word_count:
                break
            routed = _extract_passages(
                stretches, scratch.store(_route_passages(passages, anchors))
            )
            num_shards, search = math.ceil(word_count / shard_words), partial(
                _find_shard_duplicates, window=window
            )
            results = scratch.store(
                map_shards(routed, "group_id", num_shards, search, SEARCH_RESULT_SCHEMA)
            )
            span_dfs.append(results.filter("text IS NULL").drop("text"))
            stretches = results.dropna().selectExpr("doc_id", "text", "start AS offset")
        return checkpoint(merge_spans(union_all(span_dfs)))


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the words in ``spans`` from each text, keeping all columns. Spans must not overlap.

    Each word is removed with its trailing whitespace. Documents without spans are unchanged, even
    if their text is null; fully covered texts become empty. Null and duplicate ids are handled by
    ``corpus.deduplicate_by_id``.
    """
    gaps_col = unique_column_name(documents, "gaps")
    words_col = unique_column_name(documents, "words")
    gap_ranges = arrays_zip(
        expr("concat(array(0L), sort_array(collect_list(end)))").alias("start"),
        expr("sort_array(collect_list(start))").alias("end"),
    )
    gaps_by_doc = spans.groupBy("doc_id").agg(gap_ranges.alias(gaps_col))
    docs_with_gaps = selective_join(
        deduplicate_by_id(documents), gaps_by_doc, ["doc_id"], "left"
    )

    has_spans = col(gaps_col).isNotNull()
    words = when(
        has_spans,
        regexp_extract_all("text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0),
    )
    retained_slices = transform(
        gaps_col,
        lambda gap: F.slice(
            words_col, gap.start + 1, coalesce(gap.end, size(words_col)) - gap.start
        ),
    )
    # Use explode to split each text once; a projection would be inlined and evaluated per gap.
    return (
        docs_with_gaps.withColumn(words_col, explode(array(words)))
        .withColumn("text", coalesce(array_join(flatten(retained_slices), ""), "text"))
        .select(*[f"`{name}`" for name in documents.columns])
    )


def _locate_passages(
    stretches: pa.RecordBatch, window: int, anchor_words: int
) -> Columns:
    words, offsets = split_words(stretches["text"])
    ngram_starts = np.arange(len(words) - anchor_words + 1)
    ngram_hashes = hash_word_spans(
        hash_words(words), ngram_starts, ngram_starts + anchor_words
    )
    starts = _window_starts(offsets[:-1], offsets[1:], window)
    anchors = _sliding_minimum(ngram_hashes, window - anchor_words + 1)[starts]

    window_idx = np.arange(len(starts))
    is_run_start = differs_from_previous(anchors) | differs_from_previous(
        starts - window_idx
    )
    position_in_run = window_idx - np.maximum.accumulate(window_idx * is_run_start)
    first_windows = np.flatnonzero(position_in_run % MAX_WINDOWS_PER_PASSAGE == 0)
    rows = np.searchsorted(offsets, starts[first_windows], side="right") - 1
    return {
        "doc_id": stretches["doc_id"].take(rows),
        "offset": stretches["offset"].take(rows),
        "start": starts[first_windows] - offsets[rows],
        "length": np.diff(first_windows, append=len(starts)) + window - 1,
        "anchor": anchors[first_windows].view(np.int64),
    }


def _window_starts(starts: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    return concat_ranges(starts, np.maximum(ends - starts - window + 1, 0))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_shared_anchors(
    passages: DataFrame, max_copies: int | None, group_passages: int
) -> DataFrame:
    """Find anchors shared by multiple documents. A window remains in at most ``max_copies``."""
    return (
        passages.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.sum("length").alias("words"),
            ceil(least(count("*"), lit(max_copies)) / group_passages).alias("groups"),
        )
        .filter("first_doc_id < last_doc_id")
        .drop("last_doc_id")
    )


def _route_passages(passages: DataFrame, anchors: DataFrame) -> DataFrame:
    """Assign passages to salted anchor groups and collect the assignments per segment."""
    salt_expr = "pmod(xxhash64(doc_id, offset + start), groups)"
    route_expr = f"""struct(
        start,
        length,
        hash(anchor, {salt_expr}) AS group_id,
        doc_id > first_doc_id AS may_repeat,
        groups > 1 AS is_dealt
    )"""
    candidates = selective_join(passages, anchors, ["anchor"])
    return candidates.groupBy(*SEGMENT_KEY).agg(
        expr(f"collect_list({route_expr}) AS routes")
    )


def _extract_passages(stretches: DataFrame, routes: DataFrame) -> DataFrame:
    return (
        selective_join(stretches, routes, SEGMENT_KEY)
        .withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
        .selectExpr(*SEGMENT_KEY, "words", "inline(routes)")
        .selectExpr(
            "group_id",
            "doc_id",
            "offset + start AS offset",
            "may_repeat",
            "is_dealt",
            "array_join(slice(words, start + 1, length), ' ') AS text",
        )
    )


def _find_shard_duplicates(passages: pa.RecordBatch, window: int) -> Columns:
    """Return a shard's duplicate spans (null text) and segments for the next round (with text)."""
    doc_ids, positions, may_repeat, is_salted = columns_to_numpy(
        passages, "doc_id", "offset", "may_repeat", "is_dealt"
    )
    words, offsets = split_words(passages["text"])
    starts, ends = offsets[:-1], offsets[1:]
    symbols = words.dictionary_encode().indices.to_numpy() + 1
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1]

    # Identical passages are each queried, but only the earliest copy needs to be indexed.
    doc_order = np.argsort(doc_ranks)
    text_ids = passages["text"].dictionary_encode().indices.to_numpy()
    unique_rows = doc_order[np.unique(text_ids[doc_order], return_index=True)[1]]
    sizes = (ends - starts)[unique_rows]
    index = FMIndex(
        symbols[concat_ranges(starts[unique_rows], sizes)],
        lengths_to_offsets(sizes),
        doc_ranks[unique_rows],
    )
    match_lengths = index.matching_statistics(
        symbols, starts[may_repeat], ends[may_repeat], doc_ranks[may_repeat]
    )

    duplicates = _covered_intervals(
        np.flatnonzero(match_lengths >= window), offsets, window
    )
    salted_starts = _window_starts(starts[is_salted], ends[is_salted], window)
    pending = _covered_intervals(
        salted_starts[match_lengths[salted_starts] < window], offsets, window
    )
    pending_words = to_list_array(
        words.take(concat_ranges(*pending[1:])), lengths_to_offsets(pending[2])
    )
    texts = [
        pa.nulls(duplicates.shape[1], words.type),
        pc.binary_join(pending_words, " "),
    ]

    rows, interval_starts, lengths = np.hstack([duplicates, pending])
    doc_offsets = interval_starts - starts[rows] + positions[rows]
    return {
        "doc_id": doc_ids[rows],
        "start": doc_offsets,
        "end": doc_offsets + lengths,
        "text": pa.concat_arrays(texts),
    }


def _covered_intervals(
    window_starts: np.ndarray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Merge consecutive windows into intervals, as three rows: passage index, start and length."""
    rows = np.searchsorted(offsets, window_starts, side="right") - 1
    after_gap = differs_from_previous(window_starts - np.arange(len(window_starts)))
    first_windows = np.flatnonzero(after_gap | differs_from_previous(rows))
    lengths = np.diff(first_windows, append=len(window_starts)) + window - 1
    return np.stack([rows[first_windows], window_starts[first_windows], lengths])
