"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the source directory. All stages
except the last preserve the input columns. Rows with a null ``doc_id`` are dropped and the rest are
deduplicated by id; see ``tacklewise.llm.corpus.deduplicate_by_id``. Texts of any length are
processed without truncation, and empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, when

from tacklewise.llm.corpus import (
    deduplicate_by_id,
    read_corpus_table,
    unique_column_name,
)
from tacklewise.llm.decontamination import compute_contamination
from tacklewise.llm.jaccard import jaccard_components
from tacklewise.llm.language import fit_language_model, identify_languages
from tacklewise.llm.packing import pack_documents
from tacklewise.llm.queries import PACKING_END_ID, PACKING_TOKENIZER
from tacklewise.llm.substrings import remove_spans, find_duplicate_spans
from tacklewise.llm.tokenizing import resolve_tokenizer_path
from tacklewise.operators.joins import selective_join
from tacklewise.session import Scratch, materialise_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    The language model is fitted on the input documents. Documents with a null ``lang`` are
    classified like any other.
    """
    languages = identify_languages(docs, fit_language_model(docs))
    return _exclude_documents(docs, languages.filter("rejected"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Clusters use a Jaccard similarity threshold of 0.8 on five-word shingles. Null and empty texts
    never match and are kept.
    """
    return _exclude_documents(
        docs, jaccard_components(docs).filter("doc_id != component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document, and drop documents this empties.

    ``n_chars`` is recomputed for modified texts. All other documents are unchanged.
    """
    size_col = unique_column_name(docs, "bytes_before")
    deduped = remove_spans(
        docs.withColumn(size_col, octet_length("text")), find_duplicate_spans(docs)
    )
    is_unchanged = octet_length("text").eqNullSafe(col(size_col))
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return (
        deduped.filter(is_unchanged | (col("text") != ""))
        .withColumn("n_chars", n_chars)
        .drop(size_col)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item. Null texts are kept."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _exclude_documents(
        docs, compute_contamination(docs, benchmark).filter("n_hit > 0")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ``ids``, packed into 2,048-token sequences."""
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialise_to_parquet(last_stage(spark, docs, sf_dir))


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    excluded_ids = materialise_to_parquet(excluded.select("doc_id").hint("rebalance"))
    return selective_join(
        deduplicate_by_id(docs), excluded_ids, ["doc_id"], "left_anti"
    ).to(docs.schema)
