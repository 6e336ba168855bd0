"""A positional inverted index with phrase and proximity search, implemented in Spark SQL.

Postings are written in input order, one segment per input partition, so building the index needs
no shuffle or sort. A search intersects the posting lists of each phrase's two rarest terms first,
then fetches the other terms only for the remaining candidate documents.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    expr,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    translate,
    when,
    xxhash64,
)

from tacklewise.llm.corpus import get_document_texts
from tacklewise.operators.bloom import build_bloom_predicate
from tacklewise.session import Scratch, checkpoint

# Matches a run of digits, a-z and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Fits a million terms. Once a row group's dictionary is full, later postings store the full hash.
DICTIONARY_SIZE_CONFIG_KEY = "parquet.dictionary.page.size"
DICTIONARY_BYTES = 2**23


def extract_terms(text_column: str) -> Column:
    """Extract the terms from a text column, lowercasing only ASCII letters."""
    is_ascii = octet_length(text_column) == length(text_column)
    ascii_lowercased = translate(text_column, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
    normalised_text = when(is_ascii, lower(text_column)).otherwise(ascii_lowercased)
    return regexp_extract_all(normalised_text, lit(TERM_PATTERN), 0)


def build_postings(documents: DataFrame) -> DataFrame:
    """Return each word's ``term`` (64-bit hash), ``doc_id`` and zero-based ``position`` for saving.

    Searches filter on the term hash, so postings need not be sorted. Null text produces no
    postings. Null and duplicate ids are handled by ``corpus.deduplicate_by_id``.
    """
    words = posexplode(extract_terms("text")).alias("position", "word")
    return (
        get_document_texts(documents)
        .select("doc_id", words)
        .selectExpr("xxhash64(word) AS term", "doc_id", "position")
    )


def store_postings(postings: DataFrame, scratch: Scratch) -> DataFrame:
    """Save the index, sizing the Parquet dictionary for a vocabulary unless already configured."""
    conf = postings.sparkSession.conf
    with ExitStack() as cleanup:
        if conf.get(DICTIONARY_SIZE_CONFIG_KEY, None) is None:
            conf.set(DICTIONARY_SIZE_CONFIG_KEY, DICTIONARY_BYTES)
            cleanup.callback(conf.unset, DICTIONARY_SIZE_CONFIG_KEY)
        return scratch.store(postings)


def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find in-order matches of each phrase's ``terms``, with at most ``slop`` intervening terms.

    ``postings`` is a saved index. Returns ``phrase_id``, ``doc_id``, ``start`` and ``end`` for the
    shortest match at each start position. A ``slop`` of 0 finds exact phrases.
    """
    if slop < 0:
        raise ValueError("The slop cannot be negative.")
    with Scratch(postings.sparkSession) as scratch:
        terms = scratch.store(_rank_terms_by_rarity(postings, phrases))
        rarest = terms.filter("rarity = 1")
        second_rarest = terms.filter("rarity = least(2, length)")
        candidates = (
            _filter_postings(postings, rarest)
            .join(rarest, "term")
            .selectExpr("phrase_id", "doc_id", "position - offset AS origin")
        )
        pruned_df = _intersect_postings(
            candidates, second_rarest, _filter_postings(postings, second_rarest), slop
        )
        candidates = scratch.store(pruned_df.select(*candidates.columns).distinct())

        candidate_postings = postings.filter(
            build_bloom_predicate(candidates.select("doc_id"))
        )
        term_matches = _intersect_postings(
            candidates, terms, _filter_postings(candidate_postings, terms), slop
        )
        return checkpoint(_find_ordered_matches(term_matches, slop))


def _rank_terms_by_rarity(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each phrase term with its ``offset`` and ``rarity`` rank (1 is the rarest)."""
    terms = phrases.selectExpr(
        "phrase_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
    ).withColumn("term", xxhash64("term"))
    term_counts = _filter_postings(postings, terms).groupBy("term").count()
    rarity_window = Window.partitionBy("phrase_id").orderBy(
        asc_nulls_first("count"), "offset"
    )
    terms_with_counts = terms.join(term_counts, "term", "left")
    return terms_with_counts.withColumn(
        "rarity", row_number().over(rarity_window)
    ).drop("count")


def _filter_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Filter postings to ``terms`` at scan time with a Bloom filter, allowing false positives."""
    return postings.filter(build_bloom_predicate(terms.select("term")))


def _intersect_postings(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Return the postings within ``slop`` of each term's expected position in each candidate."""
    expected_positions = (
        f"explode(sequence(origin + offset - {slop}, origin + offset + {slop}))"
    )
    return (
        candidates.join(terms, "phrase_id")
        .withColumn("position", expr(expected_positions))
        .join(postings, ["doc_id", "position", "term"], "left_semi")
    )


def _find_ordered_matches(term_matches: DataFrame, slop: int) -> DataFrame:
    """Match greedily from each occurrence of a phrase's first term, taking the nearest next term."""
    greedy_match_expr = """aggregate(
        places,
        named_struct('offset', 0, 'position', start),
        (last, next) ->
            if(next.offset = last.offset + 1 AND next.position > last.position, next, last)
    )"""
    return (
        term_matches.groupBy("phrase_id", "doc_id", "origin", "length")
        .agg(expr("sort_array(collect_list(struct(offset, position))) AS places"))
        .filter("size(places) >= length")
        .withColumn(
            "start", expr("explode(filter(places, place -> place.offset = 0).position)")
        )
        .withColumn("reached", expr(greedy_match_expr))
        .filter(
            f"reached.offset = length - 1 AND reached.position - start < length + {slop}"
        )
        .groupBy("phrase_id", "doc_id", "start")
        .agg(expr("min(reached.position) + 1").alias("end"))
    )
