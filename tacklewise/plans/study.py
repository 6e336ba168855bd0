"""End-to-end tackle study pipeline, with or without model training.

Examples are computed once and reused by all downstream steps. Sampling is deterministic given the
rows and every dataset is fully overwritten, so an interrupted run can simply be rerun.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tacklewise.operators import metrics
from tacklewise.operators.classifiers import EXPLAINABLE_CLASSIFIERS
from tacklewise.operators.components import (
    PrincipalComponents,
    component_names,
    fit_pca,
)
from tacklewise.operators.evaluation import (
    CONFUSION_COUNTS_SCHEMA,
    EvaluationResult,
    evaluate_classifiers,
)
from tacklewise.operators.repeats import ROW_COUNT_COLUMN, CountedRows
from tacklewise.operators.training import (
    LINEAR_MODELS,
    TrainingSet,
    component_importances,
    rank_by_importance,
)
from tacklewise.plans.balancing import (
    BALANCED_DATASETS,
    balance_and_split,
    save_balanced_datasets,
    side,
)
from tacklewise.plans.examples import (
    FEATURES,
    LABEL,
    STORED_COLUMNS,
    build_counted_examples,
    read_counted_examples,
    require_examples,
)
from tacklewise.plans.importance import TOP_N
from tacklewise.plans.leaderboards import build_frame_leaderboards
from tacklewise.plans.merging import Sources, compute_join_cardinalities, stage_counts
from tacklewise.session import map_concurrently, create_report_df, run_concurrently
from tacklewise.sources.output import Output

OVERVIEW_DATASETS = ("leaderboards", "stage_counts")
PREPARED_DATASETS = ("cleaned", *BALANCED_DATASETS)
MODEL_RESULT_DATASETS = ("model_report", "model_explanations")


def study_data_preparation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all steps before modelling and return each prepared dataset's row and column counts.

    Writes ``leaderboards``, ``stage_counts`` and the five ``PREPARED_DATASETS`` as CSV.
    """
    sources = Sources.read(spark, source_dir)
    output = Output(spark, output_dir)
    examples = require_examples(
        build_counted_examples(sources.tracking, sources.plays, sources.tackles)
    )
    output.claim("study", *OVERVIEW_DATASETS, *PREPARED_DATASETS)

    def save_datasets() -> None:
        balanced_df = balance_and_split(examples)
        save_balanced_datasets(
            balanced_df, fit_pca(side(balanced_df, "train"), FEATURES), output
        )

    def get_dataset_shape(name: str) -> tuple:
        written_df = output.read_csv(name)
        return name, written_df.count(), len(written_df.columns)

    run_concurrently(
        spark, save_datasets, lambda: _save_overview(sources, examples, output)
    )
    return create_report_df(
        spark,
        map_concurrently(spark, get_dataset_shape, PREPARED_DATASETS),
        "dataset string, row_count bigint, column_count int",
    )


def tackle_study_end_to_end(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full study: leaderboards, cleaning, class balancing, PCA and four classifiers.

    Writes the ``study_data_preparation`` outputs, the returned report as ``model_report``, and the
    ``study_model_explanations`` result for the same models as ``model_explanations``.
    """
    sources = Sources.read(spark, source_dir)
    output = Output(spark, output_dir)
    examples = require_examples(
        build_counted_examples(sources.tracking, sources.plays, sources.tackles)
    )
    output.claim(
        "study", *OVERVIEW_DATASETS, *PREPARED_DATASETS, *MODEL_RESULT_DATASETS
    )

    def save_datasets_and_train() -> dict[str, DataFrame]:
        balanced_df = balance_and_split(examples)
        training_set = _build_training_set(balanced_df)
        trials, _ = run_concurrently(
            spark,
            lambda: _evaluate_explainable_classifiers(training_set, balanced_df),
            lambda: save_balanced_datasets(
                balanced_df, training_set.components, output
            ),
        )
        explanations = model_explanations(spark, trials, training_set.components)
        return dict(
            zip(MODEL_RESULT_DATASETS, [model_report(spark, trials), explanations])
        )

    results, _ = run_concurrently(
        spark,
        save_datasets_and_train,
        lambda: _save_overview(sources, examples, output),
    )
    map_concurrently(
        spark,
        lambda name: output.write_parquet(results[name], name),
        MODEL_RESULT_DATASETS,
    )
    return results["model_report"]


def study_model_explanations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and explain the study's four models without writing any of its datasets."""
    balanced_df = balance_and_split(
        require_examples(read_counted_examples(spark, source_dir))
    )
    training_set = _build_training_set(balanced_df)
    return model_explanations(
        spark,
        _evaluate_explainable_classifiers(training_set, balanced_df),
        training_set.components,
    )


def model_explanations(
    spark: SparkSession, trials: list[EvaluationResult], components: PrincipalComponents
) -> DataFrame:
    """Return the rank, importance and feature loadings of each principal component per model.

    Only linear models have a ``coefficient`` and an ``intercept``. Failed models are omitted.
    """
    component_loadings = components.loadings.T
    index_by_name = {
        name: index
        for index, name in enumerate(component_names(len(component_loadings)))
    }
    rows = []
    for trial in (trial for trial in trials if not trial.error):
        classifier, linear_terms = trial.model.stages[-1], [(None, None)] * len(
            component_loadings
        )
        if isinstance(classifier, LINEAR_MODELS):
            linear_terms = [
                (coef, classifier.intercept)
                for coef in classifier.coefficients.toArray()
            ]
        for rank, (name, importance) in enumerate(_rank_components(trial), start=1):
            loadings = component_loadings[index_by_name[name]]
            loading_fields = (FEATURES[np.abs(loadings).argmax()], loadings.tolist())
            rows.append(
                (
                    trial.name,
                    name,
                    rank,
                    importance,
                    *linear_terms[index_by_name[name]],
                    *loading_fields,
                )
            )
    return create_report_df(
        spark,
        rows,
        "model string, component string, place int, importance double, coefficient double,"
        " intercept double, main_feature string, loadings array<double>",
    )


def model_report(spark: SparkSession, trials: list[EvaluationResult]) -> DataFrame:
    """Return each classifier's test metrics and its three most and least important components."""

    def get_top_and_bottom_components(trial: EvaluationResult) -> tuple:
        if trial.error:
            return None, None
        names = [name for name, _ in _rank_components(trial)]
        return names[:TOP_N], names[-TOP_N:]

    detail_columns = ["top_components", "bottom_components", "error"]
    confusion_df = create_report_df(
        spark,
        [
            (
                trial.name,
                *trial.cells,
                *get_top_and_bottom_components(trial),
                trial.error,
            )
            for trial in trials
        ],
        f"model string, {CONFUSION_COUNTS_SCHEMA}, top_components array<string>,"
        " bottom_components array<string>, error string",
    )
    return metrics.with_binary_metrics(confusion_df).selectExpr(
        "model", *metrics.CONFUSION_CELLS, *metrics.BINARY_METRICS, *detail_columns
    )


def _build_training_set(balanced_df: DataFrame) -> TrainingSet:
    return TrainingSet(side(balanced_df, "train"), FEATURES, LABEL, is_stored=True)


def _evaluate_explainable_classifiers(
    training_set: TrainingSet, balanced_df: DataFrame
) -> list[EvaluationResult]:
    return evaluate_classifiers(
        EXPLAINABLE_CLASSIFIERS, training_set, side(balanced_df, "test"), LABEL
    )


def _rank_components(trial: EvaluationResult) -> list[tuple[str, float]]:
    importances = component_importances(trial.model)
    return rank_by_importance(component_names(len(importances)), importances)


def _save_overview(sources: Sources, examples: CountedRows, output: Output) -> None:
    """Write the datasets that do not depend on the class-balanced sample."""
    frame_counts = sources.frame_counts

    def save_leaderboards() -> None:
        leaderboards = build_frame_leaderboards(
            frame_counts, sources.tackles, sources.players
        )
        output.write_csv(leaderboards, "leaderboards")

    def save_stage_counts() -> None:
        counts_df = stage_counts(
            compute_join_cardinalities(sources), examples.distinct, ROW_COUNT_COLUMN
        )
        output.write_csv(counts_df, "stage_counts")

    def save_cleaned() -> None:
        output.write_csv(examples.rows().selectExpr(*STORED_COLUMNS), "cleaned")

    run_concurrently(output.spark, save_leaderboards, save_stage_counts, save_cleaned)
