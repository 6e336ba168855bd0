import random
import zlib
from collections import defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tacklewise.llm import packing
from tacklewise.llm.queries import PACKING_TOKENIZER, sequence_packing
from tacklewise.llm.tokenizing import encode_documents, resolve_tokenizer_path
from tests.llm.made_up import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_stored_rows,
    texts_by_id,
)


def cut_pieces_from_rows(spark, rows, capacity: int):
    encoded_df = encode_documents(
        create_documents_df(spark, rows), resolve_tokenizer_path(PACKING_TOKENIZER), 1
    )
    return packing.split_into_chunks(encoded_df, capacity)


def sequence_lengths(chunks) -> list[int]:
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    chunks_by_sequence = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    for sequence in chunks_by_sequence.values():
        assert [c.offset for c in sequence] == [
            0,
            *accumulate(c.length for c in sequence),
        ][:-1]
    return [
        sequence[-1].offset + sequence[-1].length
        for sequence in chunks_by_sequence.values()
    ]


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), max_size=4),
    st.integers(0, 90),
)
@settings(deadline=None, max_examples=300)
def test_subset_sum_minimises_unused_capacity(length_counts, capacity):
    choices = product(*[range(count + 1) for count in length_counts.values()])
    totals = [sum(np.multiply(list(length_counts), choice)) for choice in choices]
    selected = packing.solve_subset_sum(length_counts.items(), capacity)
    assert sum(selected.elements()) == max(
        total for total in totals if total <= capacity
    )
    assert all(count <= length_counts[length] for length, count in selected.items())


def test_packs_into_two_sequences_where_first_fit_needs_three():
    sequences, offsets = packing.assign_chunks_to_sequences([5, 4, 4, 3, 2, 2], 10)
    assert (sequences.tolist(), offsets.tolist()) == (
        [0, 1, 1, 0, 0, 1],
        [0, 0, 4, 5, 8, 8],
    )


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="11 ids"):
        packing.assign_chunks_to_sequences([11], 10)


def test_packs_each_sample_token_once_with_little_padding(spark, sample_dir, plain_ids):
    texts = texts_by_id(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    chunks = sequence_packing(spark, sample_dir).collect()
    assert sorted(chunk[:5] for chunk in chunks) == [
        (
            doc_id,
            start,
            len(chunk_tokens),
            zlib.crc32(np.array(chunk_tokens, "<u4")),
            len(token_ids),
        )
        for doc_id, token_ids in plain_ids(PACKING_TOKENIZER, texts, 1).items()
        for start in range(0, len(token_ids), 2048)
        for chunk_tokens in [token_ids[start : start + 2048]]
    ]
    lengths = sequence_lengths(chunks)
    assert max(lengths) == 2048 and sum(lengths) > 0.995 * 2048 * len(lengths)


def test_edge_case_documents_round_trip_through_packing(spark, plain_ids):
    rows = [
        *[(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(200)],
        *edge_case_rows(),
    ]
    packed_df = packing.pack_chunks(
        cut_pieces_from_rows(spark, rows, 256), 256, pool_pieces=200
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.assemble_sequences(packed_df).collect()
    }
    chunks = sorted(packed_df.drop("ids").collect())
    restored = defaultdict(list)
    for chunk in chunks:
        restored[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    assert restored == plain_ids(PACKING_TOKENIZER, texts_by_id(rows), 1)
    assert max(sequence_lengths(chunks)) == 256

    reordered_df = cut_pieces_from_rows(
        spark, random.Random(1).sample(rows, len(rows)), 256
    )
    conflicting_columns_df = reordered_df.drop("ids").selectExpr(
        "*", "'old' AS offset", "'old' AS sequence_id"
    )
    assert (
        sorted(
            packing.pack_chunks(conflicting_columns_df, 256, pool_pieces=200).collect()
        )
        == chunks
    )


def test_empty_input_returns_no_sequences(spark):
    assert packing.pack_chunks(cut_pieces_from_rows(spark, [], 2048)).isEmpty()
