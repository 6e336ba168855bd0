"""Train and compare classifiers for tackle outcome prediction."""

from collections.abc import Callable, Mapping

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tacklewise.operators import metrics, roc
from tacklewise.operators.classifiers import ALL_CLASSIFIERS, EXPLAINABLE_CLASSIFIERS
from tacklewise.operators.evaluation import (
    CONFUSION_COUNTS_SCHEMA,
    compute_auc_by_group,
    evaluate_classifiers,
    train_and_evaluate,
)
from tacklewise.operators.joins import union_all
from tacklewise.operators.repeats import ROW_COUNT_COLUMN, CountedRows
from tacklewise.operators.sampling import oversample
from tacklewise.operators.training import EMPTY_MODEL, TrainingSet, score
from tacklewise.plans.balancing import balance_and_split, save_feature_datasets
from tacklewise.plans.examples import (
    FEATURES,
    HOLDOUT_PLAY_PREDICATE,
    LABEL,
    read_counted_examples,
    require_examples,
)
from tacklewise.session import checkpoint, create_report_df, run_concurrently
from tacklewise.sources.output import Output
from tacklewise.sources.schemas import to_ddl

FEATURE_DATASET_SCHEMA = to_ddl({**dict.fromkeys(FEATURES, "double"), LABEL: "int"})


def compare_saved_sets(
    spark: SparkSession,
    sets_dir: str,
    classifiers: Mapping[str, Callable[[], Estimator]] = ALL_CLASSIFIERS,
) -> DataFrame:
    """Rank classifiers by weighted F1 using only the saved ``train`` and ``test`` datasets.

    Failed classifiers rank last and report an error instead of metrics.
    """
    datasets = Output(spark, sets_dir)
    train, test_df = run_concurrently(
        spark,
        lambda: CountedRows.stored(
            datasets.read_csv("train", FEATURE_DATASET_SCHEMA),
            [*FEATURES, LABEL],
            LABEL,
        ),
        lambda: checkpoint(datasets.read_csv("test", FEATURE_DATASET_SCHEMA)),
    )
    results = evaluate_classifiers(
        classifiers, TrainingSet(train.rows(), FEATURES, LABEL), test_df, LABEL
    )
    confusion_df = create_report_df(
        spark,
        [(result.name, *result.cells, result.error) for result in results],
        f"model string, {CONFUSION_COUNTS_SCHEMA}, error string",
    )
    return metrics.with_confusion_matrix(
        metrics.with_weighted_metrics(confusion_df)
    ).selectExpr(
        "model",
        "row_number() OVER (ORDER BY error IS NOT NULL, weighted_f1 DESC, model) AS place",
        *metrics.WEIGHTED_METRICS,
        "confusion_matrix",
        "error",
    )


def model_comparison_from_saved_sets(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the balanced ``train`` and ``test`` sets, then rank seven classifiers from the files."""
    examples = require_examples(read_counted_examples(spark, source_dir))
    output = Output(spark, output_dir).claim(
        "model_comparison_from_saved_sets", "train", "test"
    )
    save_feature_datasets(balance_and_split(examples), output)
    return compare_saved_sets(spark, output.location)


def train_and_evaluate_timed(
    spark: SparkSession, source_dir: str, classifier: str = "logistic_regression"
) -> DataFrame:
    """Train one classifier and return its holdout metrics and the duration of each phase."""
    if classifier not in ALL_CLASSIFIERS:
        raise ValueError(f"{classifier!r} is none of {', '.join(ALL_CLASSIFIERS)}.")
    examples = read_counted_examples(spark, source_dir)
    train_df, test_df = run_concurrently(
        spark,
        examples.where(f"NOT {HOLDOUT_PLAY_PREDICATE}").rows,
        examples.where(HOLDOUT_PLAY_PREDICATE).rows,
    )
    estimator = ALL_CLASSIFIERS[classifier]()
    return train_and_evaluate(classifier, estimator, train_df, test_df, FEATURES, LABEL)


def held_out_model_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank four classifiers by exact AUC on the holdout plays and report their other metrics.

    No frame of a test play, or duplicate of one, leaks into training, so the metrics estimate
    performance on unseen games.
    """
    examples = require_examples(read_counted_examples(spark, source_dir))
    train = examples.where(f"NOT {HOLDOUT_PLAY_PREDICATE}")
    test = examples.where(HOLDOUT_PLAY_PREDICATE)
    training_set = TrainingSet(oversample(train), FEATURES, LABEL)
    results = evaluate_classifiers(
        EXPLAINABLE_CLASSIFIERS, training_set, test.distinct, LABEL, ROW_COUNT_COLUMN
    )
    scored_df = _scores_by_model(
        {result.name: result.model for result in results}, test
    )
    auc_by_model = compute_auc_by_group(scored_df, LABEL, "model", ROW_COUNT_COLUMN)
    confusion_df = create_report_df(
        spark,
        [
            (result.name, *result.cells, auc_by_model.get(result.name), result.error)
            for result in results
        ],
        f"model string, {CONFUSION_COUNTS_SCHEMA}, auc double, error string",
    )
    return metrics.with_binary_metrics(confusion_df).selectExpr(
        "model",
        "row_number() OVER (ORDER BY error IS NOT NULL, auc DESC, model) AS place",
        "auc",
        *metrics.CONFUSION_CELLS,
        *metrics.BINARY_METRICS,
        "error",
    )


def model_roc_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the full ROC curve and exact AUC for four classifiers on the holdout plays.

    The result is empty unless the training and test sets each contain both classes.
    """
    examples = read_counted_examples(spark, source_dir)
    train = examples.where(f"NOT {HOLDOUT_PLAY_PREDICATE}")
    test = examples.where(HOLDOUT_PLAY_PREDICATE)
    models = [EMPTY_MODEL] * len(EXPLAINABLE_CLASSIFIERS)
    if train.has_both_classes:
        estimators = [factory() for factory in EXPLAINABLE_CLASSIFIERS.values()]
        models = TrainingSet(oversample(train), FEATURES, LABEL).fit_all(estimators)
    scored_df = _scores_by_model(dict(zip(EXPLAINABLE_CLASSIFIERS, models)), test)
    roc_steps_df = roc.compute_roc_steps(scored_df, LABEL, ["model"], ROW_COUNT_COLUMN)
    auc_df = roc.compute_roc_auc(roc_steps_df, ["model"]).filter("auc IS NOT NULL")
    # Safe to broadcast: there is one AUC row per model, regardless of the number of curve points.
    curves_df = roc.compute_roc_curve(roc_steps_df, ["model"]).join(
        auc_df.hint("broadcast"), "model"
    )
    return curves_df.selectExpr("model", "point_no", "threshold", "tpr", "fpr", "auc")


def _scores_by_model(
    models: Mapping[str, PipelineModel], test: CountedRows
) -> DataFrame:
    return union_all(
        score(model, test.distinct).selectExpr(
            f"'{name}' AS model", "score", LABEL, ROW_COUNT_COLUMN
        )
        for name, model in models.items()
    )
