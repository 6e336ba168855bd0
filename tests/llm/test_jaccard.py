import random
from fractions import Fraction
from itertools import combinations

import pytest

from tacklewise.llm.components import connected_components
from tacklewise.llm.jaccard import jaccard_components
from tacklewise.session import Scratch, create_report_df
from tests.llm.made_up import (
    collect_by_id,
    create_documents_df,
    edge_case_rows,
    generate_text,
    texts_by_id,
)


def brute_force_clusters(rows, shingle_size: int, threshold: str) -> dict:
    shingles = {}
    for doc_id, text in texts_by_id(rows).items():
        words = text.encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    components, degrees = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if (overlap := len(a & b)) and overlap >= Fraction(threshold) * (
            len(a) + len(b) - overlap
        ):
            degrees[id_a], degrees[id_b] = degrees[id_a] + 1, degrees[id_b] + 1
            min_label, max_label = sorted([components[id_a], components[id_b]])
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingles
    }


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"e{rng.randrange(5)}"
        ] * rng.randrange(2)
    return " ".join(words)


@pytest.mark.parametrize(
    ("width", "threshold", "members"), [(3, "0.9", 512), (5, "0.8", 7)]
)
def test_degrees_and_components_match_brute_force(
    spark, no_broadcasts, width, threshold, members
):
    rng, edited_text = random.Random(width), generate_text(2, 120)
    texts = [
        apply_random_edits(generate_text(1, 100), rng, rng.randrange(5))
        for _ in range(120)
    ]
    texts += [edited_text := apply_random_edits(edited_text, rng, 1) for _ in range(40)]
    texts += [
        f"{generate_text(3, 70)} {generate_text(seed, rng.randrange(25))}"
        for seed in range(10, 60)
    ]
    texts += [
        generate_text(seed, rng.randrange(1, 60), vocabulary=2)
        for seed in range(60, 120)
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows()]
    actual = jaccard_components(
        create_documents_df(spark, rows), width, float(threshold), members
    )
    assert collect_by_id(actual) == brute_force_clusters(rows, width, threshold)


def test_threshold_is_inclusive_and_empty_texts_never_match(spark):
    rows = [
        (1, "a b c d e f g h i j k l"),
        (2, "A B\nC d e f g h i j k"),
        (3, "a b c d e f g h i j"),
        (4, "two words"),
        (5, " TWO  words "),
        (6, "É"),
        (7, "é"),
        (8, ""),
        (9, ""),
        (10, None),
    ]
    assert collect_by_id(
        jaccard_components(create_documents_df(spark, rows), 3, 0.9)
    ) == {
        1: (10, 1, 1),
        2: (9, 1, 1),
        3: (8, 3, 0),
        4: (1, 4, 1),
        5: (1, 4, 1),
        6: (1, 6, 0),
        7: (1, 7, 0),
        8: (0, 8, 0),
        9: (0, 9, 0),
        10: (0, 10, 0),
    }


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(create_documents_df(spark, [])).isEmpty()


def test_zero_threshold_is_rejected(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(create_documents_df(spark, []), threshold=0)


def test_long_chain_and_star_graphs_converge_to_minimum_node_id(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(199, leaf) for leaf in range(100, 199)],
        (300, 300),
    ]
    with Scratch(spark) as scratch:
        actual = collect_by_id(
            connected_components(
                create_report_df(spark, edges, "a long, b long"), scratch
            )
        )
    assert actual == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        range(101, 200), 100
    )
