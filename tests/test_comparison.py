import numpy as np
import pytest

from tacklewise.operators import classifiers
from tacklewise.plans import balancing, comparison, predictions
from tests import made_up
from tests.expected import (
    broken_classifier,
    load_expected_examples,
    to_sorted_pandas,
    predict_logistic_probabilities,
    pairwise_auc,
    read_csv_dir,
)


def test_all_models_are_ranked_on_saved_test_set(spark, large_dir, tmp_path):
    report_df = comparison.model_comparison_from_saved_sets(
        spark, large_dir, str(tmp_path)
    )
    rows = report_df.orderBy("place").collect()
    assert {row.model for row in rows} == set(classifiers.ALL_CLASSIFIERS)
    assert [row.place for row in rows] == list(range(1, 8))
    assert rows == sorted(rows, key=lambda row: (-row.weighted_f1, row.model))
    assert rows[0].accuracy >= 0.65

    class_counts = (
        read_csv_dir(tmp_path / "test")["class"].value_counts().sort_index().to_numpy()
    )
    for row in rows:
        matrix = np.array(row.confusion_matrix)
        precision = matrix.diagonal() / matrix.sum(axis=0)
        recall = matrix.diagonal() / class_counts
        f1 = 2 * precision * recall / (precision + recall)
        expected = (
            np.array([recall, precision, recall, f1])
            @ class_counts
            / class_counts.sum()
        )
        assert row.error is None and list(matrix.sum(axis=1)) == list(class_counts)
        assert row[2:6] == pytest.approx(expected)


def test_failed_model_ranks_last_without_aborting_comparison(spark, odd_dir, tmp_path):
    balancing.leak_free_training_sets(spark, odd_dir, str(tmp_path))
    models = {"broken": broken_classifier, "tree": classifiers.decision_tree}
    report_df = comparison.compare_saved_sets(spark, str(tmp_path), models)
    tree, broken = report_df.orderBy("place").collect()
    assert tree.model == "tree" and tree.error is None and tree.accuracy > 0.5
    assert broken.error and broken.place == 2 and set(broken[2:7]) == {None}


def test_timed_evaluation_matches_reference_model(spark, odd_dir):
    examples = load_expected_examples(odd_dir)
    test_set = examples[examples.play_id % 5 == 0]
    scores = predict_logistic_probabilities(examples.drop(test_set.index), test_set)
    [row] = comparison.train_and_evaluate_timed(spark, odd_dir).collect()
    confusion_counts = np.bincount(2 * test_set["class"] + (scores > 0.5), minlength=4)
    _, fp, fn, tp = confusion_counts
    assert (
        row.test_rows == len(test_set)
        and row.confusion_matrix == confusion_counts.reshape(2, 2).tolist()
    )
    assert (row.precision, row.recall) == pytest.approx(
        (tp / (tp + fp), tp / (tp + fn))
    )
    assert row.f1 == pytest.approx(2 * tp / (2 * tp + fp + fn))
    assert [row.auc, row.roc_auc] == pytest.approx(
        [pairwise_auc(test_set["class"], scores)] * 2, 1e-3
    )
    assert min(row.train_seconds, row.eval_seconds) > 0
    assert row.total_seconds == row.train_seconds + row.eval_seconds


@pytest.mark.parametrize("folder", ["one_class_dir", "empty_dir"])
def test_timed_evaluation_returns_null_for_undefined_metrics(spark, request, folder):
    [row] = comparison.train_and_evaluate_timed(
        spark, request.getfixturevalue(folder)
    ).collect()
    assert row.auc is None and row.roc_auc is None and row.total_seconds > 0


@pytest.fixture(scope="module")
def held_out_scores(spark, odd_dir):
    jobs = {
        "logistic_regression": predictions.logistic_regression_predictions,
        "random_forest": predictions.random_forest_predictions,
        "decision_tree": predictions.decision_tree_predictions,
        "linear_svc": predictions.linear_svc_predictions,
    }
    return {
        name: to_sorted_pandas(job(spark, odd_dir).filter("is_test"))
        for name, job in jobs.items()
    }


def test_roc_curves_match_model_predictions(spark, odd_dir, held_out_scores):
    curves = comparison.model_roc_curves(spark, odd_dir).toArrow().to_pandas()
    assert set(curves.model) == set(held_out_scores)
    for name, curve in curves.sort_values("point_no").groupby("model"):
        test_set = held_out_scores[name]
        thresholds = np.unique(test_set.score)[::-1]
        assert list(curve.point_no) == list(range(len(thresholds) + 1))
        np.testing.assert_array_equal(curve.threshold, [np.nan, *thresholds])
        for label, rates in ((1, curve.tpr), (0, curve.fpr)):
            scores = test_set.score[test_set["class"] == label].to_numpy()
            np.testing.assert_allclose(
                rates, [0, *(scores >= thresholds[:, None]).mean(axis=1)]
            )
        np.testing.assert_allclose(
            curve.auc, pairwise_auc(test_set["class"], test_set.score)
        )


def test_roc_curves_are_empty_for_single_class_input(spark, one_class_dir):
    assert comparison.model_roc_curves(spark, one_class_dir).isEmpty()


def test_held_out_report_matches_model_predictions(spark, odd_dir, held_out_scores):
    rows = comparison.held_out_model_report(spark, odd_dir).orderBy("place").collect()
    assert len(rows) == 4 and rows == sorted(
        rows, key=lambda row: (-row.auc, row.model)
    )
    for row in rows:
        test_set = held_out_scores[row.model]
        confusion_counts = np.bincount(
            2 * test_set["class"] + test_set.prediction, minlength=4
        )
        assert [row.tn, row.fp, row.fn, row.tp] == list(confusion_counts)
        assert row.auc == pytest.approx(pairwise_auc(test_set["class"], test_set.score))


def test_auc_metrics_agree_when_probabilities_round_to_one(spark, sources):
    distance_by_play = {1: 1.0, 2: 1.1, 3: 2.0, 4: 2.1, 5: 50.0, 10: 60.0}
    source_dir = sources(
        tracking=[
            made_up.make_frame(play_id=n, dis=dis)
            for n, dis in distance_by_play.items()
        ],
        plays=[made_up.make_play(play_id=n) for n in distance_by_play],
        tackles=[
            made_up.make_tackle(play_id=n, made=n in (3, 4, 10))
            for n in distance_by_play
        ],
    )
    [row] = comparison.train_and_evaluate_timed(spark, source_dir).collect()
    assert (row.confusion_matrix, row.auc, row.roc_auc) == ([[0, 1], [0, 1]], 1.0, 1.0)


def test_timed_evaluation_selects_classifier_by_name(spark, odd_dir):
    [row] = comparison.train_and_evaluate_timed(spark, odd_dir, "linear_svc").collect()
    assert row.model == "linear_svc" and row.auc == row.roc_auc > 0.5
    with pytest.raises(ValueError, match="none of logistic_regression"):
        comparison.train_and_evaluate_timed(spark, odd_dir, "guessing")
