"""Queries that run each operator with production settings on full tables in a source directory.

Texts and token ids are reported as counts and digests so that runs can be compared. The operators
themselves return the full texts, spans and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, length, lit, regexp_extract_all

from tacklewise.llm import (
    language,
    main_text,
    nearest,
    packing,
    scoring,
    token_files,
    web_archives,
)
from tacklewise.llm.corpus import (
    get_document_texts,
    deduplicate_by_id,
    read_corpus_table,
)
from tacklewise.llm.decontamination import compute_contamination
from tacklewise.llm.jaccard import jaccard_components
from tacklewise.llm.spans import count_covered_words
from tacklewise.llm.substrings import remove_spans, find_duplicate_spans
from tacklewise.llm.tokenizing import encode_documents, resolve_tokenizer_path
from tacklewise.llm.words import WORD_PATTERN
from tacklewise.session import checkpoint, new_temp_path

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document and summarise the remaining text."""
    documents = get_document_texts(read_corpus_table(spark, source_dir, "documents"))
    spans = find_duplicate_spans(documents)
    deduped_df = (
        remove_spans(documents, spans)
        .select(
            "doc_id", regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words")
        )
        .selectExpr(
            "*", "size(words) AS n_kept", "sha2(array_join(words, ' '), 256) AS digest"
        )
    )
    return deduped_df.join(
        count_covered_words(spans, "n_removed"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_kept + coalesce(n_removed, 0) AS n_words",
        "coalesce(n_removed, 0) AS n_removed",
        "digest AS kept_sha256",
    )


def sequence_packing(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences of at most 2,048 tokens and return their positions."""
    documents = read_corpus_table(spark, source_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = packing.split_into_chunks(
        encode_documents(documents, tokenizer_path, PACKING_END_ID)
    )
    return packing.pack_chunks(
        chunks.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def language_identification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_corpus_table(spark, source_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    documents = deduplicate_by_id(documents)
    is_held_out = _fold(3) == 1
    predictions = language.fit_and_identify(
        documents.filter(~is_held_out), documents.filter(is_held_out)
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def main_text_extraction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's main text, removing its host's template boilerplate."""
    pages = read_corpus_table(spark, source_dir, "pages")
    articles = main_text.extract_main_text(pages, main_text.infer_templates(pages))
    return articles.withColumn("n_chars", length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    documents = read_corpus_table(spark, source_dir, "documents")
    sorted_ids_expr = "sort_array(CAST(item_ids AS array<string>))"
    return compute_contamination(
        documents, read_corpus_table(spark, source_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2(array_join({sorted_ids_expr}, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's log10 probability under word count and context tree models.

    Both models are trained on 90% of the documents.
    """
    documents = get_document_texts(read_corpus_table(spark, source_dir, "documents"))
    is_held_out = _fold(10) == 0
    train_df = documents.filter(~is_held_out)
    word_scores = scoring.word_count_scores(documents, train_df)
    byte_scores = scoring.context_tree_scores(
        documents, scoring.fit_context_tree(train_df)
    )
    return word_scores.join(byte_scores, "doc_id").select(
        "doc_id",
        is_held_out.alias("held_out"),
        *word_scores.columns[1:],
        "score",
        "bits_per_byte",
    )


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, source_dir, "embeddings")
    return nearest.search(
        nearest.build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), 20
    )


def token_file_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Export documents as flat token id files, then read back and summarise each document."""
    documents = read_corpus_table(spark, source_dir, "documents")
    export_dir = output_dir or new_temp_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(FILE_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(documents, export_dir, tokenizer_path, FILE_END_ID)
    exported_df = token_files.read_token_files(spark, export_dir)
    return exported_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    documents = read_corpus_table(spark, source_dir, "documents")
    return jaccard_components(documents, shingle_words=3, threshold=0.9)


def web_archive_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export pages as ZIP packages of WARC records, then read back and summarise each page."""
    export_dir = output_dir or new_temp_path(spark, "archives")
    web_archives.write_packages(
        read_corpus_table(spark, source_dir, "pages"), export_dir
    )
    index_entries = web_archives.read_indexes(
        web_archives.list_packages(spark, export_dir)
    )
    records = web_archives.read_records(index_entries).withColumn(
        "bytes", length("payload")
    )
    record_metadata = checkpoint(records.drop("payload", "url", "date"))
    return web_archives.resolve_revisits(
        record_metadata, "page_id", "bytes"
    ).selectExpr(
        "page_id",
        "bigint(coalesce(bytes, original.bytes)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def _fold(num_folds: int) -> Column:
    return expr(f"crc32(string(doc_id)) % {num_folds}")
