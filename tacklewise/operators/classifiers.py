"""Classifier factories by name. All use MLlib's default ``features`` and ``label`` columns."""

from collections.abc import Callable

from pyspark.ml import Estimator, Pipeline, Transformer, classification
from pyspark.ml.feature import MinMaxScaler, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, lit, transform

from tacklewise.operators.components import COMPONENT_COUNT, FEATURES_COL

MODEL_SEED = 7
RESCALED_COL = "rescaled"


class ClipToUnitRange(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Clips min-max scaled values that fall outside the training range to [0, 1]."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        clipped = transform(
            vector_to_array(RESCALED_COL),
            lambda x: least(greatest(x, lit(0.0)), lit(1.0)),
        )
        return dataset.withColumn(RESCALED_COL, array_to_vector(clipped))


def logistic_regression(iterations: int = 100, tolerance: float = 1e-6) -> Estimator:
    return classification.LogisticRegression(
        maxIter=iterations, tol=tolerance, regParam=0.0
    )


def linear_svc(iterations: int = 100) -> Estimator:
    return classification.LinearSVC(maxIter=iterations, regParam=0.0)


def decision_tree(max_depth: int = 5) -> Estimator:
    return classification.DecisionTreeClassifier(maxDepth=max_depth, seed=MODEL_SEED)


def random_forest(max_depth: int = 5, tree_count: int = 20) -> Estimator:
    return classification.RandomForestClassifier(
        maxDepth=max_depth, numTrees=tree_count, seed=MODEL_SEED
    )


def boosted_trees(max_depth: int = 5, tree_count: int = 20) -> Estimator:
    return classification.GBTClassifier(
        maxDepth=max_depth, maxIter=tree_count, stepSize=0.1, seed=MODEL_SEED
    )


def perceptron(inputs: int = COMPONENT_COUNT, hidden: int = 8) -> Estimator:
    """Build a small multilayer perceptron, standardising inputs to avoid sigmoid saturation."""
    scaler = StandardScaler(
        inputCol=FEATURES_COL, outputCol=RESCALED_COL, withMean=True
    )
    network = classification.MultilayerPerceptronClassifier(
        featuresCol=RESCALED_COL, layers=[inputs, hidden, 2], seed=MODEL_SEED
    )
    return Pipeline(stages=[scaler, network])


def naive_bayes() -> Estimator:
    """Build a multinomial naive Bayes pipeline, rescaling inputs as they must be non-negative."""
    scaler = MinMaxScaler(inputCol=FEATURES_COL, outputCol=RESCALED_COL)
    classifier = classification.NaiveBayes(featuresCol=RESCALED_COL, smoothing=1.0)
    return Pipeline(stages=[scaler, ClipToUnitRange(), classifier])


# Models that expose a coefficient or feature importance for each component.
EXPLAINABLE_CLASSIFIERS: dict[str, Callable[[], Estimator]] = {
    "logistic_regression": logistic_regression,
    "random_forest": random_forest,
    "decision_tree": decision_tree,
    "linear_svc": linear_svc,
}

ALL_CLASSIFIERS: dict[str, Callable[[], Estimator]] = {
    **EXPLAINABLE_CLASSIFIERS,
    "boosted_trees": boosted_trees,
    "perceptron": perceptron,
    "naive_bayes": naive_bayes,
}
