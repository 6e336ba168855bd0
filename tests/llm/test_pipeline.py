from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tacklewise.llm.queries import PACKING_TOKENIZER
from tacklewise.session import materialise_to_parquet
from tests.llm.made_up import collect_by_id, table
from tests.llm.test_language import BR, KO, generate_language_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

ORIGINAL = generate_language_text(KO, 1, 200)
PASSAGE = generate_language_text(KO, 2, 55)
QUESTION = generate_language_text(KO, 3, 12)
CLEAN_TEXTS = {
    **{
        doc_id: f" {generate_language_text(KO if doc_id % 2 else BR, doc_id)}\n"
        for doc_id in range(100, 160)
    },
    1: ORIGINAL,
    4: f"{generate_language_text(KO, 4)} {PASSAGE}",
    12: generate_language_text(KO, 12, 20_000).replace("a", "aa"),
}
FLAWED_TEXTS = {
    2: ORIGINAL,
    3: f"{ORIGINAL} kakaka",
    5: f"{PASSAGE}\n{generate_language_text(KO, 5)}",
    6: PASSAGE,
    7: f"{generate_language_text(KO, 7)} {QUESTION.upper()}",
    8: generate_language_text("αβ γο λε", 8),
    9: "12345",
    10: "",
    11: None,
}


def write_corpus(spark, output_dir, texts: dict) -> str:
    labels = {doc_id: "ko" if doc_id % 2 else "br" for doc_id in range(100, 160)}
    rows = [
        (doc_id, text, labels.get(doc_id), None, -1) for doc_id, text in texts.items()
    ]
    rows += [*rows[:2], *[(None, *row[1:]) for row in rows[:1]]]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    benchmark_df = table(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), CLEAN_TEXTS | FLAWED_TEXTS
    )


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes = docs_df.dtypes
    doc_ids = {*CLEAN_TEXTS, *FLAWED_TEXTS}
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialise_to_parquet(stage(spark, docs_df, corpus_dir))
        retained_docs = collect_by_id(docs_df.select("doc_id", "text", "n_chars"))
        removed_by_stage[name], doc_ids = doc_ids - retained_docs.keys(), set(
            retained_docs
        )
        assert docs_df.dtypes == input_dtypes
    assert removed_by_stage == {
        "language_id": {8, 9, 10, 11},
        "near_duplicates": {2, 3},
        "substring_dedup": {6},
        "decontamination": {7},
    }
    unchanged_docs = {doc_id: (text, -1) for doc_id, text in CLEAN_TEXTS.items()}
    assert retained_docs == unchanged_docs | {
        5: (generate_language_text(KO, 5), len(generate_language_text(KO, 5)))
    }


@pytest.mark.parametrize(
    "name", ["near_duplicates", "substring_dedup", "decontamination"]
)
def test_downstream_stage_accepts_raw_documents_and_preserves_empty_texts(
    spark, corpus_dir, name
):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage = dict(corpus_pipeline.STAGES)[name]
    retained_docs = collect_by_id(
        stage(spark, docs_df, corpus_dir).select("doc_id", "text")
    )
    assert (
        retained_docs.items() >= (CLEAN_TEXTS | {10: "", 11: None}).items()
        and None not in retained_docs
    )


def test_pipeline_packs_token_ids_of_retained_documents(spark, corpus_dir, plain_ids):
    token_ids_by_doc = defaultdict(list)
    for chunk in sorted(corpus_pipeline.run(spark, corpus_dir).collect()):
        token_ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert token_ids_by_doc == plain_ids(
        PACKING_TOKENIZER, CLEAN_TEXTS | {5: generate_language_text(KO, 5)}, 1
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).isEmpty()
