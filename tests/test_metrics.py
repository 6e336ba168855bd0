import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from tacklewise.operators import metrics, roc
from tacklewise.plans import baselines
from tests.expected import pairwise_auc, run_sql


def assert_is_binned_curve(curve, labels: np.ndarray, scores: np.ndarray) -> None:
    points = curve.toArrow().sort_by("point_no").to_pandas()
    thresholds = points.threshold[1:].to_numpy()
    assert list(points.point_no) == list(range(len(points))) and len(points) <= 1002
    assert np.isnan(points.threshold[0]) and (np.diff(thresholds) < 0).all()
    for label, rates in ((1, points.tpr), (0, points.fpr)):
        expected_rates = (scores[labels == label] >= thresholds[:, None]).mean(axis=1)
        np.testing.assert_allclose(rates, [0, *expected_rates])
        assert rates.iloc[-1] == 1
    np.testing.assert_allclose(points.auc, np.trapezoid(points.tpr, points.fpr))
    assert points.auc[0] == pytest.approx(pairwise_auc(labels, scores), abs=0.002)


@pytest.mark.parametrize("folder", ["odd_dir", "large_dir"])
def test_binned_roc_curve_has_exact_points(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    plays = run_sql(
        "FROM plays WHERE isfinite(pass_probability)", source_dir
    ).to_pandas()
    curve = baselines.roc_curve_binned(spark, source_dir)
    assert_is_binned_curve(
        curve, plays.pass_result.notna(), plays.pass_probability.to_numpy()
    )


@pytest.mark.parametrize(
    "label, score",
    [
        ("id % 400 = 0", "sin(id) + label"),
        ("id % 2 = 0", "IF(id % 3 = 0, 0.25, sin(id) + label)"),
        (
            "id % 2 = 0",
            "IF(label = 1, 0.25 + id % 7 / 1e9, IF(id % 3 = 0, sin(id), 0.25))",
        ),
        ("id % 2 = 0", "IF(id % 3 = 0, -0D, 0D) + IF(id % 5 = 0, sin(id), -0D)"),
    ],
    ids=["rare class", "common score", "nearly tied classes", "signed zeros"],
)
def test_binned_roc_curve_handles_skewed_scores(spark, label, score):
    df = spark.range(8000).selectExpr(
        "id", f"int({label}) AS label", f"double({score}) AS score"
    )
    pdf = df.toArrow().to_pandas()
    assert_is_binned_curve(
        roc.compute_binned_roc_curve(df, "label"), pdf.label, pdf.score.to_numpy()
    )


def test_binned_roc_curve_is_empty_for_single_class_input(spark, one_example_dir):
    assert baselines.roc_curve_binned(spark, one_example_dir).isEmpty()
    positives = spark.range(5).selectExpr("1 AS label", "double(id) AS score")
    assert roc.compute_binned_roc_curve(positives, "label").isEmpty()


@pytest.fixture
def predicted(spark):
    return spark.range(5000).selectExpr(
        "double(id % 3 = 0) AS label",
        "round(sin(id) + label / 2, 2) AS score",
        "double(score > 0.4) AS prediction",
    )


def test_exact_auc_matches_mllib_across_many_score_ranges(predicted, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    expected = evaluator.evaluate(predicted)
    stacked_df = predicted.selectExpr(
        "label", "stack(2, 'up', score, 'down', -score) AS (way, score)"
    )
    auc_df = roc.compute_roc_auc(
        roc.compute_roc_steps(stacked_df, "label", ["way"]), ["way"]
    ).select("way", "auc")
    assert dict(auc_df.collect()) == pytest.approx(
        {"up": expected, "down": 1 - expected}
    )


def test_weighted_metrics_match_mllib(predicted):
    counts_df = metrics.confusion_counts(predicted, "label", {"model": "prediction"})
    [actual] = (
        metrics.with_weighted_metrics(counts_df)
        .select(metrics.WEIGHTED_METRICS)
        .collect()
    )
    metric_names = ["accuracy", "weightedPrecision", "weightedRecall", "f1"]
    evaluators = [
        MulticlassClassificationEvaluator(metricName=name) for name in metric_names
    ]
    assert list(actual) == pytest.approx(
        [evaluator.evaluate(predicted) for evaluator in evaluators]
    )
