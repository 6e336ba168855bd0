import json
import math

import numpy as np
import pandas as pd
import pytest

from tacklewise.operators.repeats import CountedRows
from tacklewise.operators.sampling import balance_exactly, oversample
from tacklewise.plans import balancing
from tacklewise.plans.examples import FEATURES, NoExamplesError
from tacklewise.session import create_report_df
from tacklewise.sources.schemas import FRAME_KEY
from tests.expected import (
    assert_same_rows,
    assert_same_table,
    assert_same_up_to_signs,
    load_distinct_examples,
    load_expected_examples,
    to_sorted_pandas,
    principal_axes,
    read_csv_dir,
    repeat_pandas_rows,
)

DATASET_COLUMNS = [*FEATURES, "class"]


def assert_balances_classes(num_copies: int, examples: pd.DataFrame) -> None:
    n_majority, n_minority = examples["class"].value_counts()
    assert abs(num_copies - (n_majority - n_minority)) <= 5 * math.sqrt(
        n_majority - n_minority
    )


def make_counted_rows(spark, rows) -> CountedRows:
    df = create_report_df(spark, rows, "id int, label int, source_rows bigint")
    return CountedRows(df, ["id"], "label")


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_oversampling_duplicates_minority_class_rows(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    examples = load_expected_examples(source_dir).drop(columns="week")
    result = to_sorted_pandas(balancing.oversample_minority(spark, source_dir))
    originals, copies = (
        result[result.is_copy == flag].drop(columns="is_copy") for flag in (0, 1)
    )
    assert_same_rows(originals, examples)
    assert set(copies["class"]) == {0}
    assert len(copies.merge(originals.drop_duplicates())) == len(copies)
    assert_balances_classes(len(copies), examples)


def test_oversampling_balances_single_minority_row(spark):
    oversampled_df = oversample(make_counted_rows(spark, [(1, 0, 300_000), (2, 1, 1)]))
    class_counts = dict(oversampled_df.groupBy("label").count().collect())
    assert class_counts[0] == 300_000
    assert abs(class_counts[1] - 300_000) <= 5 * math.sqrt(300_000)
    assert oversampled_df.select(
        "id", "repeat_no", "copy_no"
    ).distinct().count() == sum(class_counts.values())


@pytest.mark.parametrize("rows", [[], [(1, 1, 5)], [(1, 1, 5), (2, 0, 2), (3, 0, 3)]])
def test_oversampling_adds_no_rows_without_class_imbalance(spark, rows):
    assert oversample(make_counted_rows(spark, rows)).count() == sum(
        count for *_, count in rows
    )
    balanced_df = balance_exactly(make_counted_rows(spark, rows)).select(
        "id", "label", "balanced_rows"
    )
    assert sorted(map(tuple, balanced_df.collect())) == rows


def test_oversampling_rejects_more_than_two_classes(spark):
    with pytest.raises(ValueError, match="two classes"):
        oversample(make_counted_rows(spark, [(1, 0, 1), (2, 1, 1), (3, 2, 1)]))


def test_exact_oversampling_replicates_minority_rows_evenly(spark, odd_dir, tmp_path):
    distinct = load_distinct_examples(odd_dir)
    result = to_sorted_pandas(balancing.oversample_exact(spark, odd_dir, str(tmp_path)))
    assert_same_rows(
        result.iloc[:, :-1], distinct[[*FRAME_KEY, "class", "source_rows"]]
    )
    n_minority, n_majority = distinct.groupby("class").source_rows.sum()
    assert list(result.groupby("class").balanced_rows.sum()) == [n_majority, n_majority]
    ratios = result.balanced_rows / result.source_rows
    assert (ratios[result["class"] == 1] == 1).all()
    assert (
        ratios[result["class"] == 0]
        .between(n_majority // n_minority, n_majority // n_minority + 1)
        .all()
    )
    saved = pd.read_parquet(tmp_path / "balanced")
    assert_same_rows(
        saved, repeat_pandas_rows(distinct, result.balanced_rows)[DATASET_COLUMNS]
    )


def test_random_split_assigns_each_example_once(spark, sample_dir):
    result = to_sorted_pandas(balancing.random_train_test_split(spark, sample_dir))
    assert_same_rows(
        result.drop(columns="split"),
        load_expected_examples(sample_dir).drop(columns="week"),
    )
    assert set(result.split) == {"train", "test"}
    for subset in (result, result[result["class"] == 0], result[result["class"] == 1]):
        assert abs((subset.split == "test").sum() - len(subset) / 5) <= 2 * math.sqrt(
            len(subset)
        )


def test_leak_free_sets_oversample_only_training_rows(spark, odd_dir, tmp_path):
    distinct = load_distinct_examples(odd_dir)
    result = to_sorted_pandas(
        balancing.leak_free_training_sets(spark, odd_dir, str(tmp_path))
    )
    assert list(result.source_rows) == list(distinct.source_rows)
    assert list(result.split) == list(
        np.where(distinct.play_id % 5 == 0, "test", "train")
    )
    copy_counts = result.written_rows - result.source_rows
    assert not copy_counts[(result.split == "test") | (result["class"] == 1)].any()
    assert_balances_classes(
        copy_counts.sum(), load_expected_examples(odd_dir).query("play_id % 5 != 0")
    )
    for split in ("train", "test"):
        expected = repeat_pandas_rows(
            distinct, result.written_rows * (result.split == split)
        )
        assert_same_rows(read_csv_dir(tmp_path / split), expected[DATASET_COLUMNS])


def test_held_out_labels_do_not_affect_oversampling(spark, odd_dir, relabelled_dir):
    original_df, relabelled_df = (
        balancing.leak_free_training_sets(spark, d) for d in (odd_dir, relabelled_dir)
    )
    assert_same_table(original_df.drop("class"), relabelled_df.drop("class"))


def test_balanced_export_uses_same_sample_for_all_outputs(spark, odd_dir, tmp_path):
    distinct = load_distinct_examples(odd_dir)
    result = to_sorted_pandas(
        balancing.balanced_train_test_export(spark, odd_dir, str(tmp_path))
    )
    assert list(result.source_rows) == list(distinct.source_rows)
    copy_counts = result.train_rows + result.test_rows - result.source_rows
    assert copy_counts.min() == 0 and not copy_counts[result["class"] == 1].any()
    assert_balances_classes(copy_counts.sum(), load_expected_examples(odd_dir))

    _, axes = principal_axes(
        repeat_pandas_rows(distinct, result.train_rows)[FEATURES].to_numpy(float)
    )
    components = np.array([json.loads(text) for text in result.pca_features_str])
    assert_same_up_to_signs(
        components, distinct[FEATURES].to_numpy(float) @ axes, within=1e-4
    )
    for split in ("train", "test"):
        row_counts = result[f"{split}_rows"]
        assert_same_rows(
            read_csv_dir(tmp_path / split),
            repeat_pandas_rows(distinct, row_counts)[DATASET_COLUMNS],
        )
        saved = read_csv_dir(tmp_path / f"{split}_pca")
        assert list(saved.columns) == ["pca_features_str"]
        assert sorted(saved.pca_features_str) == sorted(
            repeat_pandas_rows(result, row_counts).pca_features_str
        )


def test_balanced_export_raises_before_writing_on_empty_input(
    spark, empty_dir, tmp_path
):
    with pytest.raises(NoExamplesError):
        balancing.balanced_train_test_export(spark, empty_dir, str(tmp_path))
    assert not list(tmp_path.iterdir())


SAMPLING_JOBS = [
    balancing.oversample_minority,
    balancing.oversample_exact,
    balancing.random_train_test_split,
    balancing.leak_free_training_sets,
]


@pytest.mark.parametrize("job", [*SAMPLING_JOBS, balancing.balanced_train_test_export])
def test_sampling_is_independent_of_input_layout(spark, odd_dir, shuffled_dir, job):
    assert_same_table(job(spark, odd_dir), job(spark, shuffled_dir))


@pytest.mark.parametrize("job", SAMPLING_JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
