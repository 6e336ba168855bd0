"""Scalable ROC curve and AUC computation.

Input rows have a double ``score`` and a 0/1 label. Rows missing either are dropped.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tacklewise.operators.ranking import with_running_totals
from tacklewise.operators.statistics import approximate_quantiles


def compute_roc_steps(
    scored_df: DataFrame,
    label_col: str,
    group_cols: Sequence[str] = (),
    weight_expr: str = "1L",
    ranked_by: Sequence[str] = ("score",),
) -> DataFrame:
    """Return one row per group and distinct score, with running counts in descending score order.

    Tied scores are aggregated before the shuffle, so a very common score is still one row.
    Additional columns in ``ranked_by`` act as tiebreakers.
    """
    steps_df = (
        _filter_valid_scores(scored_df, label_col)
        .groupBy(*group_cols, *ranked_by)
        .agg(
            expr(f"sum(IF({label_col} = 1, {weight_expr}, 0)) AS positives"),
            expr(f"sum(IF({label_col} = 0, {weight_expr}, 0)) AS negatives"),
            expr("1L AS points"),
        )
    )
    order_cols = [-col(column) for column in ranked_by]
    return with_running_totals(
        steps_df, order_cols, ["positives", "negatives", "points"], group_cols
    )


def compute_roc_auc(steps_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` for each group.

    AUC is the fraction of positive-negative pairs that are ranked correctly, with ties counting as
    one half. It is null unless both classes are present.
    """
    concordant_pairs_expr = "sum(negatives * (running_positives - positives / 2))"
    return steps_df.groupBy(*group_cols).agg(
        expr("coalesce(sum(positives), 0) AS positives"),
        expr("coalesce(sum(negatives), 0) AS negatives"),
        expr(
            f"try_divide({concordant_pairs_expr}, double(sum(positives)) * sum(negatives)) AS auc"
        ),
    )


def compute_roc_curve(steps_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each group's ROC curve: the origin as ``point_no`` 0, then one point per step."""
    origin_expr = (
        "struct(0L AS point_no, double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
    )
    point_expr = (
        "struct(running_points AS point_no, score AS threshold,"
        " running_positives AS tp, running_negatives AS fp)"
    )
    inline_expr = f"inline(IF(running_points = 1, array({origin_expr}, {point_expr}), array({point_expr})))"
    return steps_df.selectExpr("*", inline_expr).selectExpr(
        *group_cols,
        "point_no",
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, total_positives) AS tpr",
        "try_divide(fp, total_negatives) AS fpr",
    )


def compute_binned_roc_curve(
    scored_df: DataFrame, label_col: str, max_points: int = 1000
) -> DataFrame:
    """Return the origin and up to ``max_points`` exact ROC points, with their trapezoidal ``auc``.

    Thresholds are quantiles of each class's scores. A bin holds at most about ``2 / max_points`` of
    either class's rows, so the AUC error is at most about ``1 / max_points`` regardless of class
    imbalance. This takes two scans and does not shuffle individual scores. The result is empty
    unless both classes are present.
    """
    # Adding zero normalises -0.0 to 0.0; otherwise they would fall into different bins.
    scored_df = _filter_valid_scores(scored_df, label_col).selectExpr(
        label_col, "score + 0D AS score"
    )
    class_scores_df = scored_df.selectExpr(
        *[f"IF({label_col} = {c}, score, NULL) AS class_{c}" for c in (0, 1)]
    )
    bins_per_class = max_points // 2
    probabilities = [i / bins_per_class for i in range(1, bins_per_class)]
    quantiles = approximate_quantiles(
        class_scores_df, class_scores_df.columns, probabilities
    )
    splits = sorted({-math.inf, 0.0, math.inf}.union(*quantiles.values()))
    bins_df = (
        Bucketizer(splits=splits, inputCol="score", outputCol="bin")
        .transform(scored_df)
        .groupBy("bin")
        .agg(
            expr("min(score) AS score"),
            expr(f"count_if({label_col} = 1) AS positives"),
            expr(f"count_if({label_col} = 0) AS negatives"),
        )
    )
    # There are at most ``max_points`` bins, so unpartitioned windows are safe.
    steps_df = bins_df.selectExpr(
        "*",
        "count(*) OVER (ORDER BY score DESC) AS running_points",
        "sum(positives) OVER (ORDER BY score DESC) AS running_positives",
        "sum(negatives) OVER (ORDER BY score DESC) AS running_negatives",
        "sum(positives) OVER () AS total_positives",
        "sum(negatives) OVER () AS total_negatives",
    ).filter("total_positives > 0 AND total_negatives > 0")
    trapezoid_expr = "negatives * (running_positives - positives / 2)"
    steps_with_auc_df = steps_df.selectExpr(
        "*", f"sum({trapezoid_expr}) OVER () / total_positives / total_negatives AS auc"
    )
    return compute_roc_curve(steps_with_auc_df, ["auc"]).selectExpr(
        "int(point_no) AS point_no", "threshold", "tpr", "fpr", "auc"
    )


def _filter_valid_scores(scored_df: DataFrame, label_col: str) -> DataFrame:
    return scored_df.filter(
        f"score IS NOT NULL AND NOT isnan(score) AND {label_col} IN (0, 1)"
    )
