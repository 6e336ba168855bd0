import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import mean

import pytest

from tacklewise.llm.queries import language_model_scores
from tacklewise.llm.scoring import (
    context_tree_scores,
    fit_context_tree,
    word_count_scores,
)
from tests.llm.made_up import (
    collect_by_id,
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_stored_rows,
    texts_by_id,
)


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b"\n"]


def get_bit_contexts(text: str | None, depth: int):
    """Yield (bit prefix within the byte, context bytes with the most recent first, bit) for each bit."""
    encoded = b"\n" * depth + b" ".join(tokens(text))
    for pos in range(depth, len(encoded)):
        bits = f"{encoded[pos]:08b}"
        yield from (
            (bits[:n], encoded[pos - depth : pos][::-1], bits[n]) for n in range(8)
        )


def weighted(seen: list[tuple[bytes, str]]) -> Fraction:
    """Compute the context tree weighting (CTW) probability directly from its definition."""
    estimate = Fraction(1)
    counts = Counter()
    children = defaultdict(list)
    for context, bit in seen:
        estimate *= Fraction(2 * counts[bit] + 1, 2 * counts.total() + 2)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else estimate
    )


def score_by_word_counts(
    texts: dict[int, str], training_texts: list[str | None]
) -> dict:
    counts = Counter(token for text in training_texts for token in tokens(text))
    total = counts.total()
    denominator = total + 0.1 * (len(counts) + 1)
    expected = {}
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in tokens(text)]
        score = sum(math.log10((count + 0.1) / denominator) for count in token_counts)
        expected[doc_id] = (
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            pytest.approx(score, rel=1e-9),
        )
    return expected


@pytest.mark.parametrize(("depth", "common_units"), [(2, 1000), (4, 3)])
def test_code_lengths_match_reference_implementation(spark, depth, common_units):
    training_texts = ["The cat sat.", "the  cat ate the é", "the cat sat.", None]
    rows = [(1, "the CAT sat on"), (2, "\x00🙂"), (3, None), (4, "the cat sat.")]
    trees = defaultdict(list)
    for bit_prefix, context, bit in (
        observation
        for t in training_texts
        for observation in get_bit_contexts(t, depth)
    ):
        trees[bit_prefix].append((context, bit))

    model = fit_context_tree(
        create_documents_df(spark, enumerate(training_texts)), depth
    )
    actual = collect_by_id(
        context_tree_scores(create_documents_df(spark, rows), model, common_units)
    )
    for doc_id, text in rows:
        probabilities = [
            weighted([*trees[bit_prefix], (context, bit)]) / weighted(trees[bit_prefix])
            for bit_prefix, context, bit in get_bit_contexts(text, depth)
        ]
        score = sum(map(math.log10, probabilities))
        num_bytes = len(probabilities) // 8
        assert actual[doc_id] == pytest.approx(
            (num_bytes, -score / math.log10(2) / num_bytes, score), rel=1e-9
        )


def test_word_counts_are_exact_for_common_and_rare_words(spark, no_broadcasts):
    rows = [
        *[
            (doc_id, generate_text(doc_id, 30, vocabulary=doc_id + 1))
            for doc_id in range(60)
        ],
        *edge_case_rows(),
    ]
    training_rows = rows[::2] + [(905, "x" * 20_000)]
    actual_df = word_count_scores(
        create_documents_df(spark, rows),
        create_documents_df(spark, training_rows),
        common_units=5,
    )
    assert collect_by_id(actual_df) == score_by_word_counts(
        texts_by_id(rows), [text for _, text in training_rows]
    )


def test_scores_sample_with_models_trained_on_90_percent_split(spark, sample_dir):
    texts = texts_by_id(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    actual = collect_by_id(language_model_scores(spark, sample_dir))
    expected = score_by_word_counts(
        texts, [texts[doc_id] for doc_id in texts.keys() - held_out]
    )
    assert {doc_id: row[1:5] for doc_id, row in actual.items()} == expected
    assert {doc_id for doc_id, row in actual.items() if row[0]} == held_out
    assert mean(actual[doc_id][-1] for doc_id in held_out) < 3


def test_shuffled_text_has_higher_bits_per_byte_than_original(spark):
    model = fit_context_tree(
        create_documents_df(
            spark, [(doc_id, generate_text(doc_id, 200, 30)) for doc_id in range(20)]
        )
    )
    text = generate_text(99, 100, 30)
    rows = [
        (1, text),
        (2, "".join(random.Random(1).sample(text, len(text)))),
        *edge_case_rows(),
    ]
    actual = collect_by_id(context_tree_scores(create_documents_df(spark, rows), model))
    assert actual.keys() == texts_by_id(rows).keys()
    assert 3 * actual[1][1] < actual[2][1]
    assert all(-math.inf < score < 0 for _, _, score in actual.values())


def test_untrained_model_scores_eight_bits_per_byte(spark):
    empty_df = create_documents_df(spark, [])
    single_doc_df = create_documents_df(spark, [(1, "ab c")])
    model = fit_context_tree(empty_df)
    assert collect_by_id(context_tree_scores(single_doc_df, model))[1][:2] == (6, 8.0)
    assert collect_by_id(word_count_scores(single_doc_df, empty_df)) == {
        1: (3, 0, 0, 0.0)
    }
    assert context_tree_scores(empty_df, model).isEmpty()
    assert word_count_scores(empty_df, empty_df).isEmpty()
