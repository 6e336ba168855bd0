"""Binary classification metrics. Class 1 is the positive class."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, struct

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
BINARY_METRICS = ["precision", "recall", "accuracy", "f1", "tpr", "tnr"]
WEIGHTED_METRICS = ["accuracy", "weighted_precision", "weighted_recall", "weighted_f1"]

TOTAL_COUNT_EXPR = "tp + fp + tn + fn"


def confusion_counts(
    df: DataFrame,
    label_col: str,
    predictions: Mapping[str | int, str],
    weight_expr: str = "1L",
) -> DataFrame:
    """Compute the four confusion matrix counts for each ``model`` in a single pass.

    ``predictions`` maps a model's name to the column or SQL expression of its 0/1 prediction.
    The result has one row per model, even if ``df`` is empty.
    """

    def build_counts_sql(prediction: str) -> str:
        return ", ".join(
            f"coalesce(sum({weight_expr}) FILTER (WHERE {label_col} = {actual}"
            f" AND ({prediction}) = {predicted}), 0) AS {cell}"
            for cell, (actual, predicted) in CONFUSION_CELLS.items()
        )

    model_structs = [
        struct(
            lit(name).alias("model"),
            expr(f"struct({build_counts_sql(prediction)}) AS cells"),
        )
        for name, prediction in predictions.items()
    ]
    counts_df = df.agg(array(*model_structs).alias("models"))
    return counts_df.selectExpr("inline(models)").selectExpr("model", "cells.*")


def with_binary_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``BINARY_METRICS`` to confusion counts. Metrics with a zero denominator are null."""
    precision = "try_divide(tp, tp + fp)"
    recall = "try_divide(tp, tp + fn)"
    return counts_df.selectExpr(
        "*",
        f"{precision} AS precision",
        f"{recall} AS recall",
        f"try_divide(tp + tn, {TOTAL_COUNT_EXPR}) AS accuracy",
        f"try_divide(2 * {precision} * {recall}, {precision} + {recall}) AS f1",
        f"{recall} AS tpr",
        "try_divide(tn, tn + fp) AS tnr",
    )


def with_weighted_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``WEIGHTED_METRICS``: averages of the per-class metrics, weighted by class support.

    An undefined per-class metric counts as 0. All metrics are null if the total count is 0.
    """

    def build_weighted_avg_sql(positive_metric: str, negative_metric: str) -> str:
        weighted_sum = f"(tp + fn) * coalesce({positive_metric}, 0) + (tn + fp) * coalesce({negative_metric}, 0)"
        return f"try_divide({weighted_sum}, {TOTAL_COUNT_EXPR})"

    accuracy = f"try_divide(tp + tn, {TOTAL_COUNT_EXPR})"
    precision = build_weighted_avg_sql(
        "try_divide(tp, tp + fp)", "try_divide(tn, tn + fn)"
    )
    f1 = build_weighted_avg_sql(
        "try_divide(2 * tp, 2 * tp + fp + fn)", "try_divide(2 * tn, 2 * tn + fp + fn)"
    )
    return counts_df.selectExpr(
        "*",
        f"{accuracy} AS accuracy",
        f"{precision} AS weighted_precision",
        f"{accuracy} AS weighted_recall",
        f"{f1} AS weighted_f1",
    )


def with_confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Add ``confusion_matrix``, with actual classes as rows and predicted classes as columns."""
    matrix_expr = "array(array(tn, fp), array(fn, tp))"
    return counts_df.selectExpr(
        "*", f"IF(tp IS NULL, NULL, {matrix_expr}) AS confusion_matrix"
    )
