"""Classifier training and evaluation on held-out data."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame

from tacklewise.operators.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    with_binary_metrics,
    with_confusion_matrix,
)
from tacklewise.operators.roc import compute_roc_auc, compute_roc_steps
from tacklewise.operators.training import EMPTY_MODEL, TrainingSet, score
from tacklewise.session import (
    checkpoint,
    map_concurrently,
    create_report_df,
    run_concurrently,
)

logger = logging.getLogger(__name__)

CONFUSION_COUNTS_SCHEMA = ", ".join(f"{cell} bigint" for cell in CONFUSION_CELLS)
NULL_CONFUSION_COUNTS = (None,) * len(CONFUSION_CELLS)


@dataclass(frozen=True)
class EvaluationResult:
    """A classifier's fitted model and confusion counts (tp, fp, tn, fn), or its error."""

    name: str
    model: PipelineModel = EMPTY_MODEL
    cells: tuple = NULL_CONFUSION_COUNTS
    error: str | None = None


def evaluate_classifiers(
    classifiers: Mapping[str, Callable[[], Estimator]],
    training_set: TrainingSet,
    test_df: DataFrame,
    label_col: str,
    weight_expr: str = "1L",
) -> list[EvaluationResult]:
    """Train and evaluate all classifiers concurrently. One failure does not stop the others."""

    def evaluate_classifier(name: str) -> EvaluationResult:
        try:
            model = training_set.fit(classifiers[name]())
            return EvaluationResult(
                name,
                model,
                _collect_confusion_counts(
                    score(model, test_df), label_col, weight_expr
                ),
            )
        except Exception as error:
            logger.exception("Classifier %s failed.", name)
            summary = " ".join(str(error).splitlines()[:2])
            return EvaluationResult(name, error=f"{type(error).__name__}: {summary}")

    return map_concurrently(test_df.sparkSession, evaluate_classifier, classifiers)


def train_and_evaluate(
    name: str,
    classifier: Estimator,
    train_df: DataFrame,
    test_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Apply PCA, train and evaluate a classifier, and return one row of metrics and timings.

    ``auc`` is computed from the margins and ``roc_auc`` from the scores. Margins break ties between
    probabilities that round to the same value. Each timer stops only after its phase's Spark jobs
    have finished. Metrics that are undefined for the data are null.
    """
    spark = train_df.sparkSession
    train_start = time.perf_counter()
    training_set = TrainingSet(train_df, feature_cols, label_col)
    model = (
        training_set.fit(classifier)
        if training_set.components.is_fitted
        else EMPTY_MODEL
    )
    train_end = time.perf_counter()

    scored_df = checkpoint(
        score(model, test_df).selectExpr(label_col, "margin", "score", "prediction")
    )
    stack_expr = "stack(2, 'auc', margin, 'roc_auc', score) AS (kind, score)"
    stacked_df = scored_df.selectExpr(label_col, "margin", stack_expr)
    test_row_count, cell_counts, auc_by_kind = run_concurrently(
        spark,
        scored_df.count,
        lambda: (
            _collect_confusion_counts(scored_df, label_col)
            if model.stages
            else NULL_CONFUSION_COUNTS
        ),
        lambda: compute_auc_by_group(
            stacked_df, label_col, "kind", ranked_by=["score", "margin"]
        ),
    )
    durations = (train_end - train_start, time.perf_counter() - train_end)

    report_df = create_report_df(
        spark,
        [
            (
                name,
                test_row_count,
                *cell_counts,
                auc_by_kind.get("auc"),
                auc_by_kind.get("roc_auc"),
                *durations,
            )
        ],
        f"model string, test_rows bigint, {CONFUSION_COUNTS_SCHEMA}, auc double, roc_auc double,"
        " train_seconds double, eval_seconds double",
    )
    return with_confusion_matrix(with_binary_metrics(report_df)).selectExpr(
        "model",
        "test_rows",
        "precision",
        "recall",
        "f1",
        "confusion_matrix",
        "auc",
        "roc_auc",
        "train_seconds",
        "eval_seconds",
        "train_seconds + eval_seconds AS total_seconds",
    )


def compute_auc_by_group(
    scored_df: DataFrame,
    label_col: str,
    group_col: str,
    weight_expr: str = "1L",
    ranked_by: Sequence[str] = ("score",),
) -> dict:
    """Return the exact ROC AUC per value of ``group_col``, which should have low cardinality."""
    auc_df = compute_roc_auc(
        compute_roc_steps(scored_df, label_col, [group_col], weight_expr, ranked_by),
        [group_col],
    )
    return dict(auc_df.select(group_col, "auc").collect())


def _collect_confusion_counts(
    scored_df: DataFrame, label_col: str, weight_expr: str = "1L"
) -> tuple:
    [counts] = confusion_counts(
        scored_df, label_col, {"model": "prediction"}, weight_expr
    ).collect()
    return tuple(counts[cell] for cell in CONFUSION_CELLS)
