import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tacklewise.llm.fm_index import FMIndex, WaveletTree
from tacklewise.llm.ragged import lengths_to_offsets
from tacklewise.llm.substrings import remove_spans, find_duplicate_spans
from tests.llm.made_up import (
    collect_by_id,
    create_documents_df,
    edge_case_rows,
    generate_text,
    texts_by_id,
)

SEQUENCES = st.lists(
    st.lists(st.integers(1, 3), min_size=1, max_size=25), min_size=1, max_size=8
)


def brute_force_covered_positions(rows, window) -> set[tuple[int, int]]:
    seen_ngrams, covered = set(), set()
    for doc_id, text in texts_by_id(rows).items():
        words = text.encode().split()
        ngrams = [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]
        starts = [pos for pos, ngram in enumerate(ngrams) if ngram in seen_ngrams]
        covered |= {
            (doc_id, pos + offset) for pos in starts for offset in range(window)
        }
        seen_ngrams.update(ngrams)
    return covered


def get_covered_positions(spans_df) -> set[tuple[int, int]]:
    positions = [
        (doc_id, pos)
        for doc_id, start, end in spans_df.collect()
        for pos in range(start, end)
    ]
    assert len(positions) == len(set(positions))
    return set(positions)


@given(st.lists(st.integers(0, 70), min_size=1, max_size=200), st.data())
@settings(deadline=None)
def test_wavelet_tree_rank_matches_prefix_counts(symbols, data):
    symbol = data.draw(st.sampled_from(symbols))
    positions = np.arange(len(symbols) + 1)
    ranks = WaveletTree(np.array(symbols)).rank(
        np.full(len(positions), symbol), positions
    )
    assert ranks.tolist() == [symbols[:pos].count(symbol) for pos in positions]


@given(SEQUENCES)
@settings(deadline=None, max_examples=200)
def test_matching_statistics_return_longest_matches_in_earlier_documents(sequences):
    doc_ids = np.arange(len(sequences))[::-1] // 2
    symbols = np.concatenate(sequences)
    offsets = lengths_to_offsets(list(map(len, sequences)))
    index = FMIndex(symbols, offsets, doc_ids)
    texts = ["".join(map(str, sequence)) for sequence in sequences]
    expected = []
    for pattern, doc_id in zip(texts, doc_ids):
        earlier_text = " ".join(
            text for text, other_id in zip(texts, doc_ids) if other_id < doc_id
        )
        for pos in range(len(pattern)):
            lengths = range(len(pattern) - pos + 1)
            expected.append(
                max(n for n in lengths if pattern[pos : pos + n] in earlier_text)
            )
    actual = index.matching_statistics(symbols, offsets[:-1], offsets[1:], doc_ids)
    assert actual.tolist() == expected


def test_removes_duplicate_spans_of_at_least_50_words_from_later_documents(spark):
    shared_passage = generate_text(1, 50)
    unshared_passage = generate_text(2, 60)
    rows = [
        (7, f"Before\tit  {shared_passage}\nand after."),
        (3, f"{shared_passage} {unshared_passage} {unshared_passage}"),
        (9, f"almost {shared_passage.partition(' ')[2]} again"),
        (8, shared_passage.upper()),
        (11, shared_passage.replace(" ", "\n")),
        *edge_case_rows(),
    ]
    corpus_df = create_documents_df(spark, rows)
    spans_df = find_duplicate_spans(corpus_df)
    assert sorted(spans_df.collect()) == [(7, 2, 52), (11, 0, 50)]
    deduplicated_df = remove_spans(corpus_df, spans_df)
    assert deduplicated_df.columns == corpus_df.columns
    changed_texts = {7: "Before\tit  and after.", 11: "", -3: None}
    assert (
        collect_by_id(deduplicated_df.select("doc_id", "text"))
        == texts_by_id(rows) | changed_texts
    )
    assert deduplicated_df.select("words", "gaps").distinct().collect() == [
        ("extra", "extra")
    ]


def test_matches_brute_force_across_multiple_shards_and_rounds(spark, no_broadcasts):
    rng = random.Random(5)
    shared_passage = generate_text(5, 14)
    rows = [
        (doc_id, generate_text(doc_id, rng.randrange(60), vocabulary=3))
        for doc_id in range(60)
    ]
    rows += [
        (
            doc_id,
            f"{generate_text(doc_id, 4, 2)} {shared_passage} {generate_text(-doc_id, 4, 2)}",
        )
        for doc_id in range(60, 160)
    ]
    rows += [
        (160, "a " * 300),
        (161, "a " * 200),
        (162, "a b " * 100),
        (163, "b a " * 20),
    ]
    spans_df = find_duplicate_spans(
        create_documents_df(spark, rows), window=8, shard_words=1000, group_passages=6
    )
    assert get_covered_positions(spans_df) == brute_force_covered_positions(rows, 8)


def test_long_near_duplicate_retains_only_edited_words(spark, no_broadcasts):
    words = generate_text(6, 40_000).split()
    edited = ["edit" if pos % 1000 == 500 else word for pos, word in enumerate(words)]
    corpus_df = create_documents_df(
        spark, [(1, " ".join(words)), (2, " ".join(edited))]
    )
    texts = collect_by_id(
        remove_spans(corpus_df, find_duplicate_spans(corpus_df)).select(
            "doc_id", "text"
        )
    )
    assert texts == {1: " ".join(words), 2: "edit " * 40}


def test_empty_corpus_returns_no_rows(spark):
    corpus_df = create_documents_df(spark, [])
    assert remove_spans(corpus_df, find_duplicate_spans(corpus_df)).isEmpty()


def test_rejects_zero_length_window(spark):
    with pytest.raises(ValueError, match="at least one word"):
        find_duplicate_spans(create_documents_df(spark, []), window=0)
