import pytest

from tacklewise.llm.decontamination import compute_contamination
from tacklewise.llm.postings import (
    DICTIONARY_SIZE_CONFIG_KEY,
    build_postings,
    find_phrases,
    store_postings,
)
from tacklewise.session import (
    Scratch,
    create_report_df,
    materialise_to_parquet,
    get_size_bytes,
)
from tests.llm.made_up import (
    collect_by_id,
    create_documents_df,
    edge_case_rows,
    generate_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def find_shortest_matches(words: list[str], terms: list[str], slop: int):
    for start in (position for position, word in enumerate(words) if word == terms[0]):
        remaining_words = iter(
            enumerate(words[start : start + len(terms) + slop], start + 1)
        )
        ends = [
            next((end for end, word in remaining_words if word == term), None)
            for term in terms
        ]
        if ends[-1]:
            yield start, ends[-1]


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_matches_brute_force(spark, no_broadcasts, slop):
    rows = [(doc_id, generate_text(doc_id, 60, vocabulary=4)) for doc_id in range(20)]
    phrases = [
        (phrase_id, generate_text(-phrase_id, phrase_id % 6 + 1, vocabulary=5).split())
        for phrase_id in range(1, 25)
    ]
    postings = materialise_to_parquet(build_postings(create_documents_df(spark, rows)))
    phrases_df = create_report_df(spark, phrases, "phrase_id long, terms array<string>")
    assert sorted(find_phrases(postings, phrases_df, slop).collect()) == [
        (phrase_id, doc_id, *match)
        for phrase_id, terms in phrases
        for doc_id, text in rows
        for match in find_shortest_matches(text.split(), terms, slop)
    ]


def test_words_in_overlapping_ngram_matches_are_counted_once(spark):
    question = "What is the sum of two and three, if both are in base ten?"
    items = [
        (10, question),
        (10, question),
        (9, "two and three if both are in base ten then"),
        (4, "Émile 42"),
        (None, "greater of two"),
        (5, "?!"),
        (6, None),
    ]
    rows = [
        (1, f"Quiz:{question.upper()}Then more."),
        (2, "what is the sum of two and three if ... nine words only"),
        (3, "Émile-42, Émile_42 but émile 42"),
        *edge_case_rows(),
    ]
    actual = collect_by_id(
        compute_contamination(
            create_documents_df(spark, rows), table(spark, items, ITEMS_SCHEMA)
        )
    )
    assert actual == {
        1: (17, 15, [9, 10]),
        2: (12, 0, []),
        3: (7, 4, [4]),
        -3: (0, 0, []),
        901: (0, 0, []),
        902: (0, 0, []),
        903: (5, 0, []),
        904: (30_000, 0, []),
        905: (1, 0, []),
        906: (3, 0, []),
        907: (5, 3, []),
        2**62: (3, 0, []),
    }


def test_empty_documents_or_benchmark_yields_no_matches(spark):
    rows, empty_rows = [(1, "some words")], []
    actual = compute_contamination(
        create_documents_df(spark, rows), table(spark, empty_rows, ITEMS_SCHEMA)
    )
    assert collect_by_id(actual) == {1: (2, 0, [])}
    assert compute_contamination(
        create_documents_df(spark, empty_rows), table(spark, rows, ITEMS_SCHEMA)
    ).isEmpty()


def test_postings_plan_has_no_shuffle_or_python_udf(spark, sample_dir, capsys):
    build_postings(spark.read.parquet(f"{sample_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


def test_postings_plan_has_no_blocking_operators(spark, sample_dir, capsys):
    build_postings(spark.read.parquet(f"{sample_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Sort", "Aggregate", "Window"))


def test_large_vocabulary_postings_compress_to_under_half_the_raw_hash_size(spark):
    num_postings = 2_000_000
    postings = spark.range(num_postings, numPartitions=1).selectExpr(
        "xxhash64(id div 2 % 200000) AS term"
    )
    with Scratch(spark) as scratch:
        (path,) = store_postings(postings, scratch).inputFiles()
        assert get_size_bytes(spark, path) < 4 * num_postings
    assert spark.conf.get(DICTIONARY_SIZE_CONFIG_KEY, None) is None
