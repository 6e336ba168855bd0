import json

import numpy as np
import pytest

from tacklewise.operators.components import fit_pca
from tacklewise.plans import features
from tacklewise.plans.examples import FEATURES
from tests import made_up
from tests.expected import (
    assert_same_up_to_signs,
    load_expected_examples,
    to_sorted_pandas,
    principal_axes,
)


def test_feature_json_round_trips_exactly(spark, odd_dir):
    result = to_sorted_pandas(features.feature_vectors_json(spark, odd_dir))
    expected = load_expected_examples(odd_dir)[FEATURES].to_numpy(float)
    assert (np.stack(result.features) == expected).all()
    assert (
        np.array([json.loads(text) for text in result.features_json]) == expected
    ).all()
    assert not result.features_json.str.contains(r"\s").any()


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_pca_components_match_covariance_eigenvectors(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    variances, axes = principal_axes(
        load_expected_examples(source_dir)[FEATURES].to_numpy(float)
    )
    result = features.pca_components(spark, source_dir).toArrow().to_pandas()
    loadings = result.pivot(index="feature", columns="component", values="loading").loc[
        FEATURES
    ]
    assert_same_up_to_signs(loadings.to_numpy(), axes, within=1e-7)
    stats = result.groupby("component").first()
    np.testing.assert_allclose(stats.variance, variances[:10], rtol=1e-8)
    np.testing.assert_allclose(
        stats.explained_share, variances[:10] / variances.sum(), rtol=1e-8
    )


def test_covariances_are_exactly_symmetric(spark, odd_dir):
    stats_by_pair = {
        row[:2]: row[2:]
        for row in features.feature_covariance(spark, odd_dir).collect()
    }
    assert all(
        stats == stats_by_pair[pair[::-1]] for pair, stats in stats_by_pair.items()
    )


def test_pca_is_fitted_on_training_plays_only(spark, odd_dir):
    examples = load_expected_examples(odd_dir)
    feature_matrix = examples[FEATURES].to_numpy(float)
    is_test = examples.play_id % 5 == 0
    result = to_sorted_pandas(features.pca_projection(spark, odd_dir))
    assert list(result.is_test) == list(is_test)
    _, axes = principal_axes(feature_matrix[~is_test])
    assert_same_up_to_signs(
        np.stack(result.components), feature_matrix @ axes, within=1e-5
    )


def test_scaled_pca_uses_standardised_features(spark, odd_dir):
    unscaled = load_expected_examples(odd_dir)[FEATURES].astype(float)
    scaled = ((unscaled - unscaled.mean()) / unscaled.std()).fillna(0).to_numpy()
    result = to_sorted_pandas(features.scaled_pca_projection(spark, odd_dir))
    _, axes = principal_axes(scaled)
    assert_same_up_to_signs(np.stack(result.components), scaled @ axes, within=1e-6)


@pytest.mark.parametrize("folder", ["empty_dir", "one_example_dir"])
@pytest.mark.parametrize(
    "job",
    [features.pca_components, features.pca_projection, features.scaled_pca_projection],
)
def test_pca_returns_no_rows_for_fewer_than_two_examples(spark, request, job, folder):
    assert job(spark, request.getfixturevalue(folder)).isEmpty()


def test_identical_examples_yield_orthonormal_components_with_zero_variance(
    spark, sources
):
    source_dir = sources(
        tracking=[made_up.make_frame()] * 7,
        plays=[made_up.make_play()],
        tackles=[made_up.make_tackle()],
    )
    result = features.pca_components(spark, source_dir).toArrow().to_pandas()
    assert (result.variance == 0).all() and result.explained_share.isna().all()
    axes = result.pivot(
        index="feature", columns="component", values="loading"
    ).to_numpy()
    np.testing.assert_allclose(axes.T @ axes, np.eye(10), atol=1e-9)
    scaled = to_sorted_pandas(features.scaled_pca_projection(spark, source_dir))
    assert not np.stack(scaled.components).any()


def test_component_count_is_capped_at_feature_count(spark):
    df = spark.range(20).selectExpr("id AS a", "id % 3 AS b")
    assert fit_pca(df, ["a", "b"]).loadings.shape == (2, 2)
