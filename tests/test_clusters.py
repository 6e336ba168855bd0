import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, avg

from tacklewise.operators.clustering import with_silhouette
from tacklewise.plans import clusters
from tacklewise.plans.examples import FEATURES
from tests.expected import load_expected_examples, to_sorted_pandas, principal_axes


@pytest.fixture(scope="module")
def points(odd_dir):
    features = load_expected_examples(odd_dir)[FEATURES].to_numpy(float)
    return features @ principal_axes(features)[1]


@pytest.fixture(scope="module")
def clustered(spark, odd_dir):
    return to_sorted_pandas(clusters.kmeans_clusters(spark, odd_dir))


def test_kmeans_converges_within_tolerance(points, clustered):
    centroids = np.array(
        [points[clustered.cluster == cluster_id].mean(axis=0) for cluster_id in (0, 1)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == clustered.cluster).mean() > 0.98
    assert (
        0.98
        < sq_distances.min(axis=1).sum() / clustered.squared_distance.sum()
        < 1 + 1e-9
    )


def test_labels_do_not_affect_clusters(spark, relabelled_dir, clustered):
    relabelled = to_sorted_pandas(clusters.kmeans_clusters(spark, relabelled_dir))
    assert list(relabelled.cluster) == list(clustered.cluster)


def test_report_silhouette_matches_pairwise_computation(
    spark, odd_dir, points, clustered
):
    sq_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    report = clusters.kmeans_cluster_report(spark, odd_dir).collect()
    assert len(report) == 2
    for row in report:
        in_cluster = (clustered.cluster == row.cluster).to_numpy()
        intra_distance = sq_distances[in_cluster][:, in_cluster].sum(axis=1) / (
            in_cluster.sum() - 1
        )
        inter_distance = sq_distances[in_cluster][:, ~in_cluster].mean(axis=1)
        silhouettes = (inter_distance - intra_distance) / np.maximum(
            inter_distance, intra_distance
        )
        assert row.silhouette == pytest.approx(silhouettes.mean())
        assert [row.missed_rows, row.made_rows] == list(
            np.bincount(clustered["class"][in_cluster])
        )


def test_identical_points_form_one_cluster_with_null_silhouette(spark, twins_dir):
    rows = clusters.kmeans_clusters(spark, twins_dir).collect()
    assert [(row.cluster, row.squared_distance) for row in rows] == [(0, 0.0)] * 2
    assert clusters.kmeans_cluster_report(spark, twins_dir).collect() == [
        (0, 1, 1, None)
    ]


@pytest.mark.parametrize(
    "job", [clusters.kmeans_clusters, clusters.kmeans_cluster_report]
)
def test_empty_input_returns_no_clusters(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_multi_cluster_silhouette_matches_mllib(spark):
    df = spark.range(300).selectExpr(
        "sin(id) + id % 4 AS a",
        "cos(3 * id) AS b",
        "int(IF(id = 0, 9, id % 4)) AS prediction",
    )
    [mean] = (
        with_silhouette(df, ["a", "b"], "prediction").agg(avg("silhouette")).first()
    )
    vectors = array_to_vector(array("a", "b"))
    expected = ClusteringEvaluator().evaluate(df.withColumn("features", vectors))
    assert mean == pytest.approx(expected)
