import numpy as np
import pytest

from tacklewise.operators import classifiers
from tacklewise.operators.components import component_names
from tacklewise.operators.training import TrainingSet, component_importances
from tacklewise.plans import importance
from tacklewise.plans.examples import FEATURES
from tests.expected import (
    load_expected_examples,
    fit_logistic,
    predict_logistic_probabilities,
    principal_axes,
)


def test_component_importances_are_mapped_back_to_features(spark, odd_dir):
    examples = load_expected_examples(odd_dir)
    feature_matrix = examples[FEATURES].to_numpy(float)
    _, axes = principal_axes(feature_matrix)
    result = importance.feature_importance_ranking(spark, odd_dir).toArrow().to_pandas()
    assert len(result) == 4 * (10 + 17)
    for model, ranked in result.groupby("model"):
        importances = ranked.set_index("feature").importance
        pc_importances = importances[component_names(10)].to_numpy()
        np.testing.assert_allclose(
            importances[FEATURES], np.abs(axes) @ pc_importances, atol=1e-8
        )
        if model == "logistic_regression":
            coefficients = fit_logistic(
                feature_matrix @ axes, examples["class"].to_numpy()
            )[:-1]
            np.testing.assert_allclose(pc_importances, np.abs(coefficients), atol=1e-3)
        elif model != "linear_svc":
            assert pc_importances.sum() == pytest.approx(1)
    for _, ranked in result.groupby(["model", "kind"]):
        ranked = ranked.sort_values(["importance", "feature"], ascending=[False, True])
        ranks = list(range(1, len(ranked) + 1))
        assert (
            list(ranked.rank_top) == ranks and list(ranked.rank_bottom) == ranks[::-1]
        )


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_feature_weights_minimise_log_loss(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    examples = load_expected_examples(source_dir)
    result = (
        importance.logistic_feature_effects(spark, source_dir).toArrow().to_pandas()
    )
    effects, intercept = (
        result.set_index("feature").loc[key] for key in (FEATURES, "intercept")
    )

    def log_loss(scores):
        return -np.log(np.where(examples["class"] == 1, scores, 1 - scores)).mean()

    odds = np.exp(
        examples[FEATURES].to_numpy(float) @ effects.weight + intercept.weight
    )
    min_loss = log_loss(predict_logistic_probabilities(examples, examples))
    assert log_loss(odds / (1 + odds)) == pytest.approx(min_loss, abs=1e-8)
    np.testing.assert_allclose(
        effects.effect, effects.weight * examples[FEATURES].std()
    )
    directions = np.select(
        [effects.effect > 0, effects.effect < 0], ["made", "missed"], "neither"
    )
    assert list(effects.points_to) == list(directions)
    assert intercept[["effect", "points_to"]].isna().all()


@pytest.mark.parametrize(
    "job", [importance.feature_importance_ranking, importance.logistic_feature_effects]
)
def test_result_is_empty_for_single_class_input(spark, one_class_dir, job):
    assert job(spark, one_class_dir).isEmpty()


def test_importances_are_zero_when_examples_differ_only_in_class(spark, twins_dir):
    ranking = importance.feature_importance_ranking(spark, twins_dir).collect()
    assert {row.importance for row in ranking} == {0.0}
    effects = importance.logistic_feature_effects(spark, twins_dir).collect()
    assert {row.points_to for row in effects} == {"neither", None}


def test_component_importances_raises_for_unsupported_model(spark):
    df = spark.range(10).selectExpr("id AS a", "id % 3 AS b", "id % 2 AS made")
    model = TrainingSet(df, ["a", "b"], "made").fit(classifiers.naive_bayes())
    with pytest.raises(ValueError, match="NaiveBayesModel"):
        component_importances(model)
