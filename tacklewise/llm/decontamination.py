"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, monotonically_increasing_id

from tacklewise.llm.postings import (
    build_postings,
    find_phrases,
    store_postings,
    extract_terms,
)
from tacklewise.llm.spans import merge_spans, count_covered_words
from tacklewise.session import Scratch, checkpoint

WINDOW_WORDS = 10


def find_benchmark_matches(
    postings: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``start`` and ``end`` for each match of a benchmark window.

    ``postings`` is a persisted index that can be reused across benchmarks. A window is ``window``
    consecutive words of an item; a shorter item yields one window, and an item without words yields
    none. A match may contain up to ``slop`` intervening words. All benchmark rows are searched for,
    including those with a null or duplicate ``item_id``.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    windows = (
        benchmark.select("item_id", extract_terms("text").alias("words"))
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {window} + 1, 1))) AS first",
        )
        .selectExpr("item_id", f"slice(words, first, {window}) AS terms")
        .distinct()
    )
    # The generated ids depend on partitioning, so checkpoint them before they are used twice.
    unique_phrases = windows.select("terms").distinct()
    phrases = checkpoint(
        unique_phrases.withColumn("phrase_id", monotonically_increasing_id())
    )
    phrase_items = windows.join(phrases, "terms").select("phrase_id", "item_id")
    matches = find_phrases(postings, phrases, slop)
    return matches.join(phrase_items, "phrase_id").select(
        "doc_id", "item_id", "start", "end"
    )


def compute_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Compute ``n_words``, ``n_hit`` (words within a match) and matched ``item_ids`` per document.

    See ``find_benchmark_matches``. Items with a null id count towards ``n_hit`` but are not listed,
    and an empty benchmark produces no hits. Texts are indexed without truncation, null texts have
    zero words, and empty input produces no rows. Null and duplicate document ids are handled as in
    ``corpus.deduplicate_by_id``, and other columns are ignored.
    """
    with Scratch(documents.sparkSession) as scratch:
        postings = store_postings(build_postings(documents), scratch)
        matches = scratch.store(
            find_benchmark_matches(postings, benchmark, window, slop)
        )
        word_counts = postings.groupBy("doc_id").agg(count("*").alias("n_words"))
        matched_items = matches.groupBy("doc_id").agg(
            collect_set("item_id").alias("item_ids")
        )
        return checkpoint(
            documents.selectExpr("bigint(doc_id) AS doc_id")
            .dropna()
            .distinct()
            .join(word_counts, "doc_id", "left")
            .join(count_covered_words(merge_spans(matches), "n_hit"), "doc_id", "left")
            .join(matched_items, "doc_id", "left")
            .selectExpr(
                "doc_id",
                "coalesce(n_words, 0) AS n_words",
                "coalesce(n_hit, 0) AS n_hit",
                "coalesce(sort_array(item_ids), array()) AS item_ids",
            )
        )
