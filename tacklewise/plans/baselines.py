"""Evaluation metrics for the untrained baselines that a model should outperform.

The distance rule assumes that a defender who has slowed down makes the tackle, so it scores a
frame by the distance covered since the previous frame. The other baseline is the data vendor's
pass probability.
"""

from pyspark.sql import DataFrame, SparkSession

from tacklewise.operators import metrics, roc
from tacklewise.operators.repeats import ROW_COUNT_COLUMN
from tacklewise.plans.examples import (
    LABEL,
    cast_to_numeric,
    deduplicate_attempts,
    join_frames_to_credits,
)
from tacklewise.session import create_report_df
from tacklewise.sources.tables import read_table, read_tables

# The rule predicts a tackle below these distances, in hundredths of a yard.
DISTANCE_THRESHOLDS = (0, 30, 50, 70)


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the confusion matrix for each distance threshold over all labelled frames."""
    return _rule_confusion_counts(spark, source_dir).selectExpr(
        "cut", f"stack(2, 0, tn, fp, 1, fn, tp) AS ({LABEL}, predicted_0, predicted_1)"
    )


def binary_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute precision, recall, accuracy, F1, TPR and TNR for each distance threshold."""
    return metrics.with_binary_metrics(_rule_confusion_counts(spark, source_dir))


def weighted_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute accuracy and class-weighted precision, recall and F1 for each distance threshold."""
    return metrics.with_weighted_metrics(
        _rule_confusion_counts(spark, source_dir)
    ).selectExpr(
        "cut", f"{metrics.TOTAL_COUNT_EXPR} AS row_count", *metrics.WEIGHTED_METRICS
    )


def auc_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact ROC AUC for pass probability and for negated distance as a tackle score."""
    pass_scores_df = _read_pass_scores(spark, source_dir).selectExpr(
        "'pass' AS scorer", "score", LABEL, f"1L AS {ROW_COUNT_COLUMN}"
    )
    tackle_scores_df = _read_frames_with_distance(spark, source_dir).selectExpr(
        "'tackle' AS scorer", "-dis AS score", LABEL, ROW_COUNT_COLUMN
    )
    roc_steps_df = roc.compute_roc_steps(
        pass_scores_df.unionByName(tackle_scores_df),
        LABEL,
        ["scorer"],
        ROW_COUNT_COLUMN,
    )
    scorers_df = create_report_df(spark, [("pass",), ("tackle",)], "scorer string")
    auc_df = scorers_df.join(
        roc.compute_roc_auc(roc_steps_df, ["scorer"]), "scorer", "left"
    )
    return auc_df.fillna(0, ["positives", "negatives"])


def roc_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the full ROC curve for pass probability, including the origin even for empty input."""
    scores_df = _read_pass_scores(spark, source_dir)
    curve_df = roc.compute_roc_curve(roc.compute_roc_steps(scores_df, LABEL))
    if scores_df.dropna().isEmpty():
        return create_report_df(
            spark, [(0, None, 0, 0, None, None)], curve_df.schema.simpleString()
        )
    return curve_df


def roc_curve_binned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ROC curve for pass probability, binned to about 1,000 points, and its AUC."""
    return roc.compute_binned_roc_curve(_read_pass_scores(spark, source_dir), LABEL)


def _read_frames_with_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    tracking, tackles = read_tables(spark, source_dir, "tracking", "tackles")
    frames_df = cast_to_numeric(tracking, ["dis"]).filter("dis IS NOT NULL")
    return join_frames_to_credits(frames_df, deduplicate_attempts(tackles))


def _rule_confusion_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    prediction_exprs = {
        threshold: f"int(dis < {threshold / 100}D)" for threshold in DISTANCE_THRESHOLDS
    }
    counts_df = metrics.confusion_counts(
        _read_frames_with_distance(spark, source_dir),
        LABEL,
        prediction_exprs,
        ROW_COUNT_COLUMN,
    )
    return counts_df.withColumnRenamed("model", "cut")


def _read_pass_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    plays = cast_to_numeric(
        read_table(spark, source_dir, "plays"), ["pass_probability"]
    )
    return plays.selectExpr(
        "pass_probability AS score", f"int(pass_result IS NOT NULL) AS {LABEL}"
    )
