"""K-means clustering on principal components, and silhouette scores for any grouping."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, least, when

from tacklewise.functions.vectors import squared_distance
from tacklewise.operators.classifiers import MODEL_SEED
from tacklewise.operators.statistics import (
    collect_column_summaries,
    summarise,
    select_columns_by_variance,
)
from tacklewise.operators.training import TrainingSet
from tacklewise.session import run_concurrently

MAX_SILHOUETTE_GROUPS = 100


def cluster(df: DataFrame, feature_cols: Sequence[str], count: int = 2) -> DataFrame:
    """Add each row's ``components``, nearest ``cluster`` and ``squared_distance`` to its centroid.

    If all features are constant, every row is assigned to cluster 0 at distance 0.
    """
    training_set, summaries = run_concurrently(
        df.sparkSession,
        lambda: TrainingSet(df, feature_cols),
        lambda: collect_column_summaries(df, feature_cols),
    )
    projected = training_set.components.project(df)
    if not select_columns_by_variance(summaries):
        return projected.selectExpr("*", "0 AS cluster", "0D AS squared_distance")
    # Raising initSteps above the default makes it almost certain that all k centroids are initialised.
    kmeans = KMeans(k=count, maxIter=20, initSteps=4, seed=MODEL_SEED)
    centroids = training_set.fit(kmeans).stages[-1].clusterCenters()
    coordinates = [f"components[{axis}]" for axis in range(len(centroids[0]))]
    distances = array(
        *[squared_distance(coordinates, centroid) for centroid in centroids]
    )
    return projected.withColumn("distances", distances).selectExpr(
        "* EXCEPT (distances)",
        "int(array_position(distances, array_min(distances))) - 1 AS cluster",
        "array_min(distances) AS squared_distance",
    )


def with_silhouette(
    df: DataFrame, coordinates: Sequence[str], group_col: str
) -> DataFrame:
    """Add each row's exact ``silhouette`` score using squared Euclidean distance.

    Avoids pairwise comparisons: the mean squared distance to a group is the squared distance to its
    centroid plus its total variance. Single-row groups score 0. With only one group, scores are null.
    """
    group_stats = _compute_group_stats(df, coordinates, group_col)
    if len(group_stats) < 2:
        return df.selectExpr("*", "double(NULL) AS silhouette")
    mean_distances = {}
    intra_distances = []
    inter_distances = []
    for i, (group_key, (size, centroid, variance)) in enumerate(group_stats.items()):
        distance_col = f"to_group_{i}"
        is_member = col(group_col).eqNullSafe(group_key)
        mean_distances[distance_col] = (
            squared_distance(coordinates, centroid) + variance
        )
        intra_distances.append(
            when(is_member, expr(f"try_divide({distance_col} * {size}, {size - 1})"))
        )
        inter_distances.append(when(~is_member, col(distance_col)))
    silhouette_terms = {
        "inside": coalesce(*intra_distances),
        "outside": least(*inter_distances),
    }
    with_distances = df.withColumns(mean_distances).withColumns(silhouette_terms)
    return with_distances.selectExpr(
        *df.columns,
        "coalesce(try_divide(outside - inside, greatest(outside, inside)), 0D) AS silhouette",
    )


def _compute_group_stats(
    df: DataFrame, coordinates: Sequence[str], group_col: str
) -> dict:
    """Return each group's size, centroid and total variance (mean squared distance to the centroid)."""
    limit = MAX_SILHOUETTE_GROUPS * len(coordinates)
    summaries = summarise(df, coordinates, [group_col]).take(limit + 1)
    if len(summaries) > limit:
        raise ValueError(f"{group_col} has more than {MAX_SILHOUETTE_GROUPS} groups.")
    summaries_by_group = {}
    for summary in summaries:
        summaries_by_group.setdefault(summary[group_col], {})[
            summary.column_name
        ] = summary
    group_stats = {}
    for group_key, axis_summaries in summaries_by_group.items():
        size = axis_summaries[coordinates[0]].row_count
        sample_variance = sum(
            axis_summaries[axis].variance or 0.0 for axis in coordinates
        )
        centroid = [axis_summaries[axis].mean for axis in coordinates]
        group_stats[group_key] = (size, centroid, sample_variance * (size - 1) / size)
    return group_stats
