"""Feature importance for classifying made and missed tackles.

The models are trained on principal components, so their importances and coefficients are per
component. These are mapped back to the original features using the PCA loadings.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tacklewise.operators.classifiers import (
    EXPLAINABLE_CLASSIFIERS,
    logistic_regression,
)
from tacklewise.operators.components import component_names
from tacklewise.operators.statistics import (
    collect_column_summaries,
    compute_correlations,
)
from tacklewise.operators.training import (
    TrainingSet,
    component_importances,
    rank_by_importance,
)
from tacklewise.plans.examples import (
    FEATURES,
    LABEL,
    read_counted_examples,
    read_examples,
)
from tacklewise.session import create_report_df, run_concurrently

TOP_N = 3
OUTCOME_BY_SIGN = {1: "made", -1: "missed", 0: "neither"}


def feature_importance_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank principal components and original features by importance for each of four models."""
    schema = (
        "model string, kind string, feature string, importance double,"
        " rank_top int, rank_bottom int"
    )
    examples = read_counted_examples(spark, source_dir)
    if not examples.has_both_classes:
        return create_report_df(spark, [], schema)
    estimators = [factory() for factory in EXPLAINABLE_CLASSIFIERS.values()]
    training_set = TrainingSet(examples.rows(), FEATURES, LABEL)
    abs_loadings = np.abs(training_set.components.loadings)

    rows = []
    for name, model in zip(EXPLAINABLE_CLASSIFIERS, training_set.fit_all(estimators)):
        importances = component_importances(model)
        rankings = {
            "component": rank_by_importance(
                component_names(len(importances)), importances
            ),
            "raw": rank_by_importance(FEATURES, abs_loadings @ importances),
        }
        rows += [
            (name, kind, feature, importance, index + 1, len(ranking) - index)
            for kind, ranking in rankings.items()
            for index, (feature, importance) in enumerate(ranking)
        ]
    return create_report_df(spark, rows, schema)


def logistic_feature_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each feature's effect size and direction in a converged logistic regression model.

    ``weight`` is the change in log odds per unit of the feature, ``effect`` per standard deviation.
    """
    schema = "feature string, weight double, effect double, points_to string"
    examples = read_counted_examples(spark, source_dir)
    if not examples.has_both_classes:
        return create_report_df(spark, [], schema)
    examples_df = examples.rows()
    training_set, summaries = run_concurrently(
        spark,
        lambda: TrainingSet(examples_df, FEATURES, LABEL),
        lambda: collect_column_summaries(examples_df, FEATURES),
    )
    logistic_model = training_set.fit(
        logistic_regression(iterations=1000, tolerance=1e-10)
    ).stages[-1]
    weights = training_set.components.loadings @ logistic_model.coefficients.toArray()
    effects = weights * np.sqrt([summaries[feature].variance for feature in FEATURES])
    directions = [OUTCOME_BY_SIGN[sign] for sign in np.sign(effects)]
    intercept_row = ("intercept", logistic_model.intercept, None, None)
    return create_report_df(
        spark, [*zip(FEATURES, weights, effects, directions), intercept_row], schema
    )


def class_correlation_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top and bottom three features by absolute correlation with the label.

    This is a sanity check on the models. Correlations are compared at nine decimal places, so
    complementary features tie and are ordered by name.
    """
    correlations_df = compute_correlations(
        read_examples(spark, source_dir), FEATURES, [LABEL]
    )
    ranked_df = correlations_df.filter("correlation IS NOT NULL").selectExpr(
        "*",
        "row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, column_a) AS from_top",
        "int(count(*) OVER ()) AS ranked",
    )
    return ranked_df.selectExpr(
        "stack(2, 'top', from_top, 'bottom', ranked - from_top + 1) AS (side, place)",
        "column_a AS feature",
        "correlation",
    ).filter(f"place <= {TOP_N}")
