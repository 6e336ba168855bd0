"""Model training on principal components, and scoring.

A fitted model is a single ``PipelineModel`` from raw feature columns to the prediction, so it can
be saved as a unit and applied to a batch or streaming DataFrame.
"""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.ml import Estimator, PipelineModel, classification
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tacklewise.operators.components import FEATURES_COL, fit_pca
from tacklewise.session import checkpoint, map_concurrently

# Placeholder for when there is no usable training data. It scores every row as null.
EMPTY_MODEL = PipelineModel([])

# Declaring the number of classes saves estimators a pass over the data to infer it.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

LINEAR_MODELS = (classification.LogisticRegressionModel, classification.LinearSVCModel)
TREE_MODELS = (
    classification.DecisionTreeClassificationModel,
    classification.RandomForestClassificationModel,
    classification.GBTClassificationModel,
)


class TrainingSet:
    """Training data projected onto its principal components once and reused across fits.

    Estimators run hundreds of small jobs, so the projection is checkpointed to truncate its
    lineage. The input is checkpointed too, unless ``is_stored`` indicates that it already is.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        label_column: str | None = None,
        is_stored: bool = False,
    ):
        if label_column and label_column.lower() in map(str.lower, features):
            raise ValueError(
                f"The label {label_column!r} must not be one of the features."
            )
        labelled_df = rows.selectExpr(
            *features, f"double({label_column or 'NULL'}) AS label"
        )
        labelled_df = labelled_df if is_stored else checkpoint(labelled_df)
        self.components = fit_pca(labelled_df, features)
        self._reduction = self.components.for_learning(labelled_df, features)
        projected_df = self._reduction.transform(labelled_df).select(
            FEATURES_COL, "label"
        )
        self._points = checkpoint(
            projected_df.withMetadata("label", BINARY_LABEL_METADATA)
        )

    def fit(self, estimator: Estimator) -> PipelineModel:
        """Fit an estimator or pipeline that reads the ``features`` and ``label`` columns."""
        model = estimator.fit(self._points)
        stages = model.stages if isinstance(model, PipelineModel) else [model]
        return PipelineModel([*self._reduction.stages, *stages])

    def fit_all(self, estimators: Iterable[Estimator]) -> list[PipelineModel]:
        """Fit several estimators concurrently."""
        return map_concurrently(self._points.sparkSession, self.fit, estimators)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``margin``, ``score`` and the 0/1 ``prediction``.

    ``score`` is the probability of class 1, or the margin if the model outputs no probabilities.
    """
    columns = rows.columns
    if not model.stages:
        return rows.selectExpr(
            "*",
            "double(NULL) AS margin",
            "double(NULL) AS score",
            "int(NULL) AS prediction",
        )
    predictions_df = model.transform(rows)
    has_probability = "probability" in predictions_df.columns
    source_column, threshold = (
        ("probability", 0.5) if has_probability else ("rawPrediction", 0)
    )
    score_exprs = {
        "margin": vector_to_array("rawPrediction")[1],
        "score": vector_to_array(source_column)[1],
    }
    return predictions_df.withColumns(score_exprs).selectExpr(
        *columns, "margin", "score", f"int(score > {threshold}D) AS prediction"
    )


def score_first_trees(
    model: PipelineModel, rows: DataFrame, tree_count: int
) -> DataFrame:
    """Add ``score``, the margin of the first ``tree_count`` trees of a gradient-boosted model."""
    if not model.stages:
        return score(model, rows)
    *feature_stages, gbt_model = model.stages
    trees = gbt_model.trees[:tree_count]
    weights = gbt_model.treeWeights[:tree_count]
    tree_stages = [tree.setPredictionCol(f"tree_{i}") for i, tree in enumerate(trees)]
    margin_expr = " + ".join(
        f"{weight!r}D * tree_{i}" for i, weight in enumerate(weights)
    )
    predictions_df = PipelineModel([*feature_stages, *tree_stages]).transform(rows)
    return predictions_df.selectExpr(*rows.columns, f"{margin_expr} AS score")


def component_importances(model: PipelineModel) -> np.ndarray:
    """Return each component's absolute coefficient or impurity-based feature importance."""
    classifier = model.stages[-1]
    if isinstance(classifier, LINEAR_MODELS):
        return np.abs(classifier.coefficients.toArray())
    if isinstance(classifier, TREE_MODELS):
        return classifier.featureImportances.toArray()
    raise ValueError(
        f"{type(classifier).__name__} does not tell which inputs matter to it."
    )


def rank_by_importance(
    names: Sequence[str], importances: Sequence[float]
) -> list[tuple[str, float]]:
    """Return (name, importance) pairs sorted by descending importance, then by name."""
    return sorted(
        zip(names, map(float, importances), strict=True), key=lambda p: (-p[1], p[0])
    )
