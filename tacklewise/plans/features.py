"""Feature vector assembly, standardisation, covariance and PCA."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tacklewise.functions.vectors import double_array
from tacklewise.operators.components import fit_pca, standardise
from tacklewise.operators.statistics import (
    collect_column_summaries,
    compute_correlations,
)
from tacklewise.plans.examples import (
    FEATURES,
    HOLDOUT_PLAY_PREDICATE,
    LABEL,
    read_examples,
)
from tacklewise.session import checkpoint_evenly, create_report_df, run_concurrently
from tacklewise.sources.schemas import FRAME_KEY

# Variances below this fraction of the largest variance are reported as 0.
RATIO_TOLERANCE = 1e-9


def feature_vectors_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each example's features as an array and as a JSON string for CSV export."""
    vectors_df = read_examples(spark, source_dir).withColumn(
        "features", double_array(FEATURES)
    )
    return vectors_df.selectExpr(
        *FRAME_KEY, LABEL, "features", "to_json(features) AS features_json"
    )


def standard_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardise the features to zero mean and unit standard deviation."""
    examples_df = checkpoint_evenly(read_examples(spark, source_dir))
    return standardise(examples_df, FEATURES).selectExpr(*FRAME_KEY, LABEL, "scaled")


def feature_covariance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the covariance and correlation of every ordered feature pair, or null if undefined."""
    join_keys = ["feature_a", "feature_b"]
    correlations_df = compute_correlations(
        read_examples(spark, source_dir), FEATURES, FEATURES
    )
    feature_pairs = [
        (feature_a, feature_b) for feature_a in FEATURES for feature_b in FEATURES
    ]
    return create_report_df(
        spark, feature_pairs, "feature_a string, feature_b string"
    ).join(
        correlations_df.toDF(*join_keys, "covariance", "correlation"), join_keys, "left"
    )


def pca_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the explained variance and feature loadings of the top ten principal components."""
    examples_df = checkpoint_evenly(
        read_examples(spark, source_dir).selectExpr(*FEATURES)
    )
    pca, summaries = run_concurrently(
        spark,
        lambda: fit_pca(examples_df, FEATURES),
        lambda: collect_column_summaries(examples_df, FEATURES),
    )
    rows = []
    if pca.is_fitted:
        total_variance = sum(summary.variance for summary in summaries.values())
        variance_ratios = pca.explained_shares
        variance_ratios[variance_ratios < RATIO_TOLERANCE * variance_ratios[0]] = 0
        rows = [
            (
                component_no,
                feature,
                ratio * total_variance,
                ratio if total_variance else None,
                loading,
            )
            for component_no, (ratio, loadings) in enumerate(
                zip(variance_ratios, pca.loadings.T), start=1
            )
            for feature, loading in zip(FEATURES, loadings)
        ]
    return create_report_df(
        spark,
        rows,
        "component int, feature string, variance double, explained_share double, loading double",
    )


def pca_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit PCA on the training plays and project all examples onto the ten components."""
    examples_df = checkpoint_evenly(read_examples(spark, source_dir))
    pca = fit_pca(examples_df.filter(f"NOT {HOLDOUT_PLAY_PREDICATE}"), FEATURES)
    return pca.project(examples_df.filter(lit(pca.is_fitted))).selectExpr(
        *FRAME_KEY, LABEL, f"{HOLDOUT_PLAY_PREDICATE} AS is_test", "components"
    )


def scaled_pca_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project examples onto ten components, standardising first so no feature's scale dominates."""
    examples_df = checkpoint_evenly(read_examples(spark, source_dir))
    pca = fit_pca(examples_df, FEATURES, scaled=True)
    return pca.project(examples_df.filter(lit(pca.is_fitted))).selectExpr(
        *FRAME_KEY, LABEL, "components"
    )
