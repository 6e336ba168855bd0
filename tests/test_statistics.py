import numpy as np
import pytest

from tacklewise.operators import statistics
from tacklewise.operators.imputation import is_sparse
from tacklewise.session import create_report_df


def test_key_stats_are_exact_across_full_bigint_range(spark):
    edge_values = [
        None,
        0,
        1,
        31,
        32,
        63,
        64,
        65,
        -1,
        -64,
        -65,
        2**63 - 1,
        -(2**63),
        1,
        64,
        None,
    ]
    keys = [(a, b) for a in (None, 1, 2) for b in edge_values]
    df = create_report_df(spark, keys, "a bigint, b bigint").repartition(3)
    [key_stats] = statistics.compute_key_stats(df, ["a", "b"]).collect()
    assert key_stats == (len(keys), len(set(keys)), sum(None in key for key in keys))


def test_imputation_statistics_handle_ties_even_counts_and_all_null_column(spark):
    values = [(1, 5, None), (2, 5, None), (10, 3, None), (11, 3, None), (None, 9, None)]
    df = create_report_df(spark, values, "even double, odd double, empty double")
    assert statistics.medians(df, df.columns) == {"even": 6.0, "odd": 5.0}
    assert statistics.compute_modes(df, df.columns) == {"even": 1.0, "odd": 3.0}
    assert statistics.means(df, df.columns) == {"even": 6.0, "odd": 5.0}
    assert set(statistics.approximate_medians(df, df.columns)) == {"even", "odd"}


def test_approximate_quantiles_are_accurate_across_many_partitions(spark):
    df = spark.range(4_000_000, numPartitions=40).selectExpr("double(id) AS value")
    quantiles = statistics.approximate_quantiles(df, ["value"], [0.1, 0.5, 0.9])
    assert quantiles["value"] == pytest.approx(
        [400_000, 2_000_000, 3_600_000], abs=4000
    )


def test_variance_is_exact_for_constants_and_numerically_stable_for_large_values(spark):
    df = spark.range(999, numPartitions=7).selectExpr(
        "0.1D AS constant", "1e9D + id % 3 AS far"
    )
    summaries = statistics.collect_column_summaries(df, df.columns)
    assert (summaries["constant"].mean, summaries["constant"].variance) == (0.1, 0.0)
    assert summaries["far"].variance == pytest.approx(
        np.var(np.arange(999) % 3, ddof=1)
    )
    assert statistics.select_columns_by_variance(summaries) == ["far"]


def test_exactly_sixty_percent_missing_is_not_sparse():
    assert not is_sparse(3, 5) and not is_sparse(0, 0)
    assert is_sparse(6 * 10**17 + 1, 10**18)
