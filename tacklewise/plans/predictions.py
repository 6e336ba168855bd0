"""Classify tackles as made or missed from the examples' ten principal components.

The ``*_predictions`` jobs hold out every fifth play, oversample the rest to balance the classes,
train on the result and score all examples. Scores are null if the training set is missing a class.
"""

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tacklewise.functions.football import is_file_in_weeks
from tacklewise.operators import classifiers
from tacklewise.operators.repeats import CountedRows
from tacklewise.operators.sampling import oversample
from tacklewise.operators.training import EMPTY_MODEL, TrainingSet, score
from tacklewise.plans.examples import (
    EXAMPLE_SOURCES,
    FEATURES,
    HOLDOUT_PLAY_PREDICATE,
    LABEL,
    build_examples,
    build_counted_examples,
    read_counted_examples,
    with_week,
)
from tacklewise.session import run_concurrently
from tacklewise.sources.output import Output
from tacklewise.sources.schemas import FRAME_KEY
from tacklewise.sources.tables import read_tables

LAST_TRAINING_WEEK = 7
IS_LATER_WEEK = f"coalesce(week > {LAST_TRAINING_WEEK}, true)"

PREDICTION_COLUMNS = [
    *FRAME_KEY,
    LABEL,
    f"{HOLDOUT_PLAY_PREDICATE} AS is_test",
    "score",
    "prediction",
]


def train_model(
    classifier: Estimator, train_examples: CountedRows, balanced: bool = False
) -> PipelineModel:
    """Fit PCA and the classifier, or return ``EMPTY_MODEL`` if the training set lacks a class."""
    if not train_examples.has_both_classes:
        return EMPTY_MODEL
    train_df = oversample(train_examples) if balanced else train_examples.rows()
    return TrainingSet(train_df, FEATURES, LABEL).fit(classifier)


def predict_tackles(
    spark: SparkSession, source_dir: str, estimator: Estimator
) -> DataFrame:
    """Train the given classifier and return a score and prediction for every example."""
    examples = read_counted_examples(spark, source_dir)
    train_examples = examples.where(f"NOT {HOLDOUT_PLAY_PREDICATE}")
    model, examples_df = run_concurrently(
        spark,
        lambda: train_model(estimator, train_examples, balanced=True),
        examples.rows,
    )
    return score(model, examples_df).selectExpr(*PREDICTION_COLUMNS)


def logistic_regression_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict tackle probabilities with unregularised logistic regression."""
    return predict_tackles(spark, source_dir, classifiers.logistic_regression())


def random_forest_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict tackle probabilities with a random forest of 20 trees of depth 5."""
    return predict_tackles(spark, source_dir, classifiers.random_forest())


def decision_tree_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict tackle probabilities with a decision tree of depth 5."""
    return predict_tackles(spark, source_dir, classifiers.decision_tree())


def linear_svc_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score examples with signed margins from a linear support vector classifier."""
    return predict_tackles(spark, source_dir, classifiers.linear_svc())


def boosted_trees_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict tackle probabilities with 20 gradient-boosted trees of depth 5."""
    return predict_tackles(spark, source_dir, classifiers.boosted_trees())


def perceptron_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict tackle probabilities with a multilayer perceptron (one eight-unit hidden layer)."""
    return predict_tackles(spark, source_dir, classifiers.perceptron())


def naive_bayes_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict tackle probabilities with naive Bayes on principal components scaled to [0, 1]."""
    return predict_tackles(spark, source_dir, classifiers.naive_bayes())


def save_logistic_model(
    train_examples: CountedRows, output: Output, name: str = "model"
) -> None:
    """Fit PCA and logistic regression, and save them as one pipeline model."""
    model = train_model(classifiers.logistic_regression(), train_examples)
    model.write().overwrite().save(output.own_path(name))


def load_model(output: Output, name: str = "model") -> PipelineModel:
    return PipelineModel.load(output.path(name))


def score_with_saved_model(
    spark: SparkSession, source_dir: str, output_dir: str
) -> DataFrame:
    """Score all examples with the ``model`` saved in ``output_dir`` and write them to ``scores``."""
    output = Output(spark, output_dir).claim("saved_model_scoring", "scores")
    examples = build_examples(
        *read_tables(spark, source_dir, *EXAMPLE_SOURCES), ["file_name"]
    )
    scores = score(load_model(output), with_week(examples)).selectExpr(
        *FRAME_KEY, "week", LABEL, f"{IS_LATER_WEEK} AS is_test", "score", "prediction"
    )
    return output.save_parquet(scores, "scores")


def saved_model_scoring(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the first seven weeks, save the model, then reload it to score all weeks."""
    output = Output(spark, output_dir).claim("saved_model_scoring", "model", "scores")
    tracking, plays, tackles = read_tables(spark, source_dir, *EXAMPLE_SOURCES)
    train_tracking = tracking.filter(is_file_in_weeks(range(LAST_TRAINING_WEEK + 1)))
    save_logistic_model(build_counted_examples(train_tracking, plays, tackles), output)
    return score_with_saved_model(spark, source_dir, output.location)
