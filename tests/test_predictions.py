import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tacklewise.operators.components import compute_numerical_rank
from tacklewise.operators.training import TrainingSet
from tacklewise.plans import predictions
from tacklewise.plans.examples import FEATURES
from tacklewise.sources.schemas import FRAME_KEY
from tests import made_up
from tests.expected import (
    assert_same_rows,
    assert_same_table,
    load_expected_examples,
    to_sorted_pandas,
    predict_logistic_probabilities,
    pairwise_auc,
)

# Maps each job to (decision threshold for predicting a tackle, minimum held-out AUC).
MODELS = {
    predictions.logistic_regression_predictions: (0.5, 0.68),
    predictions.random_forest_predictions: (0.5, 0.65),
    predictions.decision_tree_predictions: (0.5, 0.6),
    predictions.linear_svc_predictions: (0.0, 0.68),
    predictions.boosted_trees_predictions: (0.5, 0.65),
    predictions.perceptron_predictions: (0.5, 0.6),
    predictions.naive_bayes_predictions: (0.5, 0.55),
}


@pytest.mark.parametrize("job", MODELS)
def test_models_reach_min_auc_on_held_out_plays(spark, large_dir, job):
    threshold, min_auc = MODELS[job]
    scored = to_sorted_pandas(job(spark, large_dir))
    assert_same_rows(
        scored[[*FRAME_KEY, "class"]],
        load_expected_examples(large_dir)[[*FRAME_KEY, "class"]],
    )
    assert (scored.is_test == (scored.play_id % 5 == 0)).all()
    assert (scored.prediction == (scored.score > threshold)).all()
    assert threshold == 0 or scored.score.between(0, 1).all()
    assert scored.groupby("class").prediction.mean().mean() == pytest.approx(
        0.5, abs=0.2
    )
    test_df = scored[scored.is_test]
    assert pairwise_auc(test_df["class"], test_df.score) >= min_auc


@pytest.mark.parametrize(
    "job", [predictions.random_forest_predictions, predictions.naive_bayes_predictions]
)
def test_held_out_labels_and_file_layout_do_not_affect_scores(
    spark, odd_dir, relabelled_dir, job
):
    assert_same_table(
        job(spark, odd_dir).drop("class"), job(spark, relabelled_dir).drop("class")
    )


@pytest.mark.parametrize("folder", ["one_class_dir", "empty_dir"])
@pytest.mark.parametrize(
    "job", [predictions.boosted_trees_predictions, predictions.saved_model_scoring]
)
def test_scores_are_null_without_both_classes(spark, request, job, folder):
    source_dir = request.getfixturevalue(folder)
    scored = to_sorted_pandas(job(spark, source_dir))
    assert len(scored) == len(load_expected_examples(source_dir))
    assert scored.score.isna().all() and scored.prediction.isna().all()


@pytest.mark.parametrize("job", MODELS)
def test_models_handle_examples_that_differ_only_in_class(spark, twins_dir, job):
    first, second = job(spark, twins_dir).collect()
    assert np.isfinite(first.score) and first.score == second.score


def test_saved_model_scores_later_weeks_without_retraining(
    spark, odd_dir, tmp_path, monkeypatch
):
    examples = load_expected_examples(odd_dir)
    scored = to_sorted_pandas(
        predictions.saved_model_scoring(spark, odd_dir, str(tmp_path))
    )
    is_train = examples.week <= 7
    assert list(scored.is_test) == list(~is_train)
    np.testing.assert_allclose(
        scored.score,
        predict_logistic_probabilities(examples[is_train], examples),
        atol=2e-3,
    )

    monkeypatch.delattr(TrainingSet, "fit")
    rescored = to_sorted_pandas(
        predictions.score_with_saved_model(spark, odd_dir, str(tmp_path))
    )
    pd.testing.assert_frame_equal(rescored, scored)
    assert len(pd.read_parquet(tmp_path / "scores")) == len(scored)


def test_training_set_rejects_label_as_feature(spark):
    with pytest.raises(ValueError, match="label"):
        TrainingSet(spark.range(1), [*FEATURES, "Class"], "class")


def test_model_is_robust_to_single_outlier(spark, large_dir, tmp_path):
    example = load_expected_examples(large_dir).query("play_id % 5 != 0").iloc[0]
    outlier = made_up.make_frame(
        *map(int, example[FRAME_KEY[:3]]), frame_id=999, o="1e10"
    )
    made_up.write_table(
        tmp_path / "tracking.parquet" / "wild.parquet", "tracking", [outlier]
    )
    for name in ("tracking.parquet/all.parquet", "plays.parquet", "tackles.parquet"):
        pq.write_table(
            pq.read_table(f"{large_dir}/{name.split('/')[0]}"), tmp_path / name
        )
    scored = to_sorted_pandas(
        predictions.logistic_regression_predictions(spark, str(tmp_path))
    )
    test_df = scored[scored.is_test]
    assert (
        999 in set(scored.frame_id)
        and pairwise_auc(test_df["class"], test_df.score) >= 0.68
    )


@pytest.mark.parametrize("wild_row", [0, 500])
def test_numerical_rank_excludes_only_constant_and_collinear_features(spark, wild_row):
    df = spark.range(1000).selectExpr(
        f"IF(id = {wild_row}, 1e12, id % 7) AS wild",
        f"IF(id = {wild_row}, 1e12, id % 11) AS also_wild",
        "id % 13 * 1e-9 AS tiny",
        "id % 17 / 17 AS share",
        "1 - id % 17 / 17 AS rest",
        "0.3D AS constant",
    )
    assert compute_numerical_rank(df, df.columns) == 4
    assert compute_numerical_rank(df.filter("id BETWEEN 20 AND 21"), df.columns) == 1
