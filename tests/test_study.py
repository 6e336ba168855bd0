import json
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tacklewise.operators.classifiers import EXPLAINABLE_CLASSIFIERS
from tacklewise.operators.components import component_names
from tacklewise.plans import leaderboards_sql, study
from tacklewise.plans.examples import FEATURES, NoExamplesError
from tacklewise.plans.merging import Sources
from tacklewise.sources.output import Output
from tests.expected import (
    assert_same_rows,
    assert_same_table,
    broken_classifier,
    load_expected_examples,
    read_csv_dir,
    run_sql,
)


def test_study_saves_datasets_and_reports_four_models(spark, large_dir, tmp_path):
    report = study.tackle_study_end_to_end(spark, large_dir, str(tmp_path)).collect()
    examples = load_expected_examples(large_dir)[[*FEATURES, "class"]]
    datasets = {name: read_csv_dir(tmp_path / name) for name in study.PREPARED_DATASETS}
    assert_same_rows(datasets["cleaned"], examples)
    assert all(
        len(datasets[split]) == len(datasets[f"{split}_pca"])
        for split in ("train", "test")
    )
    assert read_csv_dir(tmp_path / "stage_counts").row_count.min() == len(examples)
    leaderboards = run_sql(leaderboards_sql.FRAME_LEADERBOARDS, large_dir).to_pandas()
    assert sorted(read_csv_dir(tmp_path / "leaderboards").frames) == sorted(
        leaderboards.frames
    )

    missed, made = datasets["test"]["class"].value_counts().sort_index()
    assert {row.model for row in report} == set(EXPLAINABLE_CLASSIFIERS)
    for row in report:
        assert row.error is None and (row.tp + row.fn, row.tn + row.fp) == (
            made,
            missed,
        )
        assert row.accuracy == (row.tp + row.tn) / (made + missed) >= 0.62
        assert (
            len(
                {*row.top_components, *row.bottom_components} & set(component_names(10))
            )
            == 6
        )


def test_explanations_match_reported_models(spark, odd_dir, tmp_path):
    report = study.tackle_study_end_to_end(spark, odd_dir, str(tmp_path)).collect()
    path = str(tmp_path / "model_explanations")
    assert_same_table(
        study.study_model_explanations(spark, odd_dir), spark.read.parquet(path)
    )
    test = read_csv_dir(tmp_path / "test")
    explanations = pd.read_parquet(path)
    projected = list(
        map(json.loads, read_csv_dir(tmp_path / "test_pca").pca_features_str)
    )

    for row in report:
        ranking = explanations[explanations.model == row.model].sort_values("place")
        assert (
            list(ranking.place) == list(range(1, 11))
            and ranking.importance.is_monotonic_decreasing
        )
        assert list(ranking.component[:3]) == row.top_components
        assert list(ranking.component[-3:]) == row.bottom_components
        ranking = ranking.set_index("component").loc[component_names(10)]
        loadings = np.stack(ranking.loadings)
        assert list(ranking.main_feature) == [
            FEATURES[i] for i in np.abs(loadings).argmax(axis=1)
        ]
        np.testing.assert_allclose(
            test[FEATURES].to_numpy() @ loadings.T, projected, atol=1e-3
        )
        if row.model in ("random_forest", "decision_tree"):
            assert (
                ranking.importance.sum() == pytest.approx(1)
                and ranking.coefficient.isna().all()
            )
        else:
            margins = (
                projected @ ranking.coefficient.to_numpy() + ranking.intercept.iloc[0]
            )
            assert (margins > 0).sum() == row.tp + row.fp


def test_study_scans_tracking_twice(spark, odd_dir, odd_tables, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    sources = Sources.read(spark, odd_dir)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = sources.tracking.mapInArrow(count_rows, sources.tracking.schema)
    monkeypatch.setattr(
        Sources, "read", lambda *_: replace(sources, tracking=instrumented_df)
    )
    study.tackle_study_end_to_end(spark, odd_dir)
    assert rows_read.value == 2 * len(odd_tables["tracking"])


def test_study_on_csv_sources_continues_after_model_failure(
    spark, csv_dir, monkeypatch
):
    monkeypatch.setitem(EXPLAINABLE_CLASSIFIERS, "linear_svc", broken_classifier)
    report = {
        row.model: row
        for row in study.tackle_study_end_to_end(spark, csv_dir).collect()
    }
    failed = report.pop("linear_svc")
    assert "nowhere" in failed.error and set(failed[1:-1]) == {None}
    assert len(report) == 3 and all(row.accuracy > 0.5 for row in report.values())


def test_rerun_completes_interrupted_data_preparation(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_write_csv = Output.write_csv

    def write_duplicates_until_interrupted(output, df, name):
        original_write_csv(output, df.union(df), name)
        if name == "train":
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Output, "write_csv", write_duplicates_until_interrupted)
        study.study_data_preparation(spark, odd_dir, str(tmp_path))
    summary = study.study_data_preparation(spark, odd_dir, str(tmp_path)).collect()
    assert summary == study.study_data_preparation(spark, odd_dir).collect()
    assert all(read_csv_dir(tmp_path / row.dataset).shape == row[1:] for row in summary)

    row_counts = {row.dataset: row.row_count for row in summary}
    n_majority, n_minority = load_expected_examples(odd_dir)["class"].value_counts()
    n_balanced = row_counts["train"] + row_counts["test"]
    assert row_counts["cleaned"] == n_majority + n_minority
    assert abs(n_balanced - 2 * n_majority) <= 5 * math.sqrt(n_majority - n_minority)
    assert abs(row_counts["test"] - n_balanced / 5) <= 2 * math.sqrt(n_balanced)


@pytest.mark.parametrize(
    "job", [study.study_data_preparation, study.tackle_study_end_to_end]
)
def test_study_without_examples_raises_before_writing(spark, empty_dir, tmp_path, job):
    with pytest.raises(NoExamplesError, match="No example is left"):
        job(spark, empty_dir, str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("folder", ["one_class_dir", "one_example_dir"])
def test_each_model_reports_metrics_or_error_on_single_class_data(
    spark, request, folder
):
    report = study.tackle_study_end_to_end(
        spark, request.getfixturevalue(folder)
    ).collect()
    assert len(report) == 4 and all(
        (row.tp is None) == bool(row.error) for row in report
    )
