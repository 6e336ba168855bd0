import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tacklewise.llm.corpus import deduplicate_by_id
from tacklewise.llm.language import fit_language_model, identify_languages
from tacklewise.llm.letter_grams import NUM_FEATURES, count_ngrams, tf_idf
from tacklewise.llm.queries import language_identification
from tacklewise.llm.ragged import segment_sums
from tests.llm.made_up import (
    collect_by_id,
    create_documents_df,
    edge_case_rows,
    read_stored_rows,
    table,
    texts_by_id,
)

LABELLED_SCHEMA = "text string, lang string"

# Syllables for synthetic languages. LATIN and CYRILLIC are two scripts of the same language.
KO = "ka ko mi nu ta"
BR = "brel stor wend schi"
LATIN = "zu fy xo"
CYRILLIC = "да не жи ло"


def generate_language_text(syllables: str, seed: int, length: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables.split(), k=3)) for _ in range(length))


def make_training_rows() -> list[tuple]:
    languages = [(KO, "ko"), (BR, "br"), (LATIN, "two"), (CYRILLIC, "two")]
    rows = [
        (generate_language_text(syllables, seed), label)
        for syllables, label in languages
        for seed in range(40)
    ]
    mislabelled = [(generate_language_text(KO, seed), "br") for seed in range(100, 104)]
    return [
        *rows,
        *mislabelled,
        (None, "ko"),
        ("123", "digits"),
        (generate_language_text(BR, 1), None),
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(table(spark, make_training_rows(), LABELLED_SCHEMA))


def test_ngrams_ignore_case_and_non_letters():
    counts = count_ngrams(pa.array(["Ab, ÉB!", "ab 12 éb", None, "1 + 2", "a"]))
    rows = np.split(counts.features, counts.offsets[1:-1])
    assert rows[0].tolist() == rows[1].tolist()
    assert segment_sums(counts.values, counts.offsets).tolist() == [
        4 + 6 + 5,
        4 + 6 + 5,
        0,
        0,
        1 + 2 + 1,
    ]
    vectors = tf_idf(counts, np.linspace(1, 5, NUM_FEATURES, dtype=np.float32))
    assert segment_sums(vectors.values**2, vectors.offsets) == pytest.approx(
        [1, 1, 0, 0, 1]
    )


def test_ngram_counts_are_independent_of_batching():
    texts = [
        None,
        "",
        "12",
        generate_language_text(KO, 1, 20_000),
        "İß 😀 a",
        generate_language_text(CYRILLIC, 2, 3000),
    ] * 3
    batch_counts = count_ngrams(pa.array(texts))
    for text, start, end in zip(
        texts, batch_counts.offsets[:-1], batch_counts.offsets[1:], strict=True
    ):
        single_counts = count_ngrams(pa.array([text]))
        assert np.array_equal(batch_counts.features[start:end], single_counts.features)
        assert np.array_equal(batch_counts.values[start:end], single_counts.values)
    assert len(count_ngrams(pa.array([]))) == 0
    assert count_ngrams(pa.array([None] * 200_000 + ["a"])).offsets[-2:].tolist() == [
        0,
        4,
    ]


def test_count_ngrams_has_bounded_peak_memory():
    texts = pa.array([generate_language_text(BR, 1, 300)] * 500)
    count_ngrams(texts[:1])
    tracemalloc.start()
    try:
        count_ngrams(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 5 * texts.nbytes


def test_sample_has_high_held_out_accuracy_and_low_rejection_rate(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = language_identification(spark, sample_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(labels) and 0.3 < len(held_out) / len(rows) < 0.37
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in rows]) < 0.005
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize(
    "taught", [make_training_rows(), []], ids=["labels", "no_labels"]
)
def test_classifies_training_texts_without_rescanning(spark, tmp_path, capsys, taught):
    rows = [(doc_id, *row) for doc_id, row in enumerate(taught)] + [
        (*row, None) for row in edge_case_rows()
    ]
    input_df = table(spark, rows, f"doc_id long, {LABELLED_SCHEMA}")
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    actual_df = language_identification(spark, str(tmp_path))
    actual_df.explain()
    plan_sections = capsys.readouterr().out.split("MapInArrow")
    (text_scan_plan,) = [section for section in plan_sections if "text#" in section]
    assert re.search(r"Filter .*crc32.* % 3\) = 1", text_scan_plan)

    model = fit_language_model(
        deduplicate_by_id(input_df).filter("crc32(string(doc_id)) % 3 != 1")
    )
    expected_df = identify_languages(input_df, model)
    assert sorted(actual_df.drop("held_out").collect()) == sorted(expected_df.collect())


def test_one_language_can_have_centroids_in_two_scripts(spark, model):
    rows = enumerate(
        generate_language_text(syllables, 500)
        for syllables in (KO, BR, LATIN, CYRILLIC)
    )
    predictions = collect_by_id(
        identify_languages(create_documents_df(spark, rows), model)
    )
    assert [predictions[doc_id][0] for doc_id in range(4)] == ["ko", "br", "two", "two"]
    assert all(
        score > 0.9 and not rejected for _, score, rejected in predictions.values()
    )


def test_rejects_unknown_languages_but_accepts_short_text(spark, model):
    rows = [
        (1, generate_language_text("αβ γο λε", 1)),
        (2, generate_language_text("pha gue cra ka", 2)),
        (3, "kakomi"),
    ]
    predictions = collect_by_id(
        identify_languages(create_documents_df(spark, rows), model)
    )
    assert [predictions[doc_id][2] for doc_id in (1, 2, 3)] == [True, True, False]
    assert {language for language, _, _ in predictions.values()} <= {"ko", "br", "two"}


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [
        *edge_case_rows(),
        (1, "12 + ½ = ²"),
        (2, generate_language_text(KO, 3, 50_000)),
    ]
    predictions = collect_by_id(
        identify_languages(create_documents_df(spark, rows), model)
    )
    assert predictions.keys() == texts_by_id(rows).keys()
    undetermined = {
        doc_id: row for doc_id, row in predictions.items() if row[0] == "und"
    }
    assert undetermined == dict.fromkeys([-3, 1, 901, 902], ("und", 0.0, True))
    assert predictions[2][::2] == ("ko", False)


def test_model_is_independent_of_row_order(spark):
    forward_model, reversed_model = (
        fit_language_model(table(spark, rows, LABELLED_SCHEMA), sample_per_language=15)
        for rows in (make_training_rows(), make_training_rows()[::-1])
    )
    assert np.array_equal(forward_model.centroids, reversed_model.centroids)
    assert np.array_equal(forward_model.least_cosines, reversed_model.least_cosines)


def test_empty_model_returns_undetermined_without_rejecting_valid_text(spark):
    model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    predictions_df = identify_languages(
        create_documents_df(spark, [(1, "some text"), (2, None)]), model
    )
    assert collect_by_id(predictions_df) == {
        1: ("und", 0.0, False),
        2: ("und", 0.0, True),
    }
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()
