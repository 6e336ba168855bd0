"""Cluster analysis of how well made and missed tackles separate in feature space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tacklewise.operators.clustering import cluster, with_silhouette
from tacklewise.operators.components import COMPONENT_COUNT
from tacklewise.plans.examples import (
    FEATURES,
    LABEL,
    read_counted_examples,
    read_examples,
)
from tacklewise.session import checkpoint, checkpoint_evenly
from tacklewise.sources.schemas import FRAME_KEY


def kmeans_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run k-means (k=2) on the examples' ten principal components, ignoring the label."""
    clustered_df = cluster(read_counted_examples(spark, source_dir).rows(), FEATURES)
    return clustered_df.selectExpr(*FRAME_KEY, LABEL, "cluster", "squared_distance")


def kmeans_cluster_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the class counts and mean silhouette score for each of the two clusters."""
    clustered_df = cluster(read_counted_examples(spark, source_dir).rows(), FEATURES)
    points_df = checkpoint(clustered_df.selectExpr(LABEL, "cluster", "components"))
    component_exprs = [f"components[{index}]" for index in range(COMPONENT_COUNT)]
    return (
        with_silhouette(points_df, component_exprs, "cluster")
        .groupBy("cluster")
        .agg(
            expr(f"count_if({LABEL} = 1) AS made_rows"),
            expr(f"count_if({LABEL} = 0) AS missed_rows"),
            expr("avg(silhouette) AS silhouette"),
        )
    )


def class_silhouette(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean silhouette score of the labels on the raw features, per class and overall."""
    examples_df = checkpoint_evenly(
        read_examples(spark, source_dir).selectExpr(*FEATURES, LABEL)
    )
    scope_expr = f"explode(array(IF({LABEL} = 1, 'made', 'missed'), 'all')) AS scope"
    return (
        with_silhouette(examples_df, FEATURES, LABEL)
        .selectExpr(scope_expr, "silhouette")
        .groupBy("scope")
        .agg(expr("count(*) AS row_count"), expr("avg(silhouette) AS silhouette"))
    )
