"""Helpers for joining a very large table to smaller tables that also grow.

Spark broadcasts a side whose size is below the session's broadcast threshold. Otherwise it uses a
shuffle join, and adaptive query execution (AQE) splits the skewed partitions.
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, struct

from tacklewise.operators.bloom import CAPACITY, build_bloom_predicate
from tacklewise.operators.repeats import ROW_COUNT_COLUMN, deduplicate_with_counts
from tacklewise.session import fits_broadcast


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def selective_join(
    left_df: DataFrame, right_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialised ``right_df`` that matches few rows, shuffling only candidate matches.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(right_df):
        return left_df.join(right_df, keys, how)
    may_match = build_bloom_predicate(right_df.select(*keys))
    joined_df = left_df.filter(may_match).join(right_df, keys, how)
    return (
        joined_df
        if how in ("inner", "left_semi")
        else union_all([joined_df, left_df.filter(~may_match)])
    )


def aggregate_by_key(df: DataFrame, keys: list[str], *agg_exprs: str) -> DataFrame:
    """Aggregate by ``keys`` so that the result can be joined back to skewed data.

    The keys are grouped as one struct. Otherwise the join would reuse the aggregate's partitioning,
    which prevents AQE skew join optimisation.
    """
    aggregated_df = df.groupBy(struct(*keys).alias("grouping_key")).agg(
        *map(expr, agg_exprs)
    )
    return aggregated_df.selectExpr("grouping_key.*", "* EXCEPT (grouping_key)")


def may_have_partner(
    right_df: DataFrame, keys: list[str], low_cardinality_key: str
) -> Column:
    """Build a Bloom filter scan predicate for the keys in ``right_df``, with few false positives.

    ``low_cardinality_key`` is a join key column with few distinct values. Filtering on it still
    prunes rows when the number of full keys exceeds the Bloom filter's capacity.
    """
    keys_df = right_df.selectExpr(*keys)
    key_predicate = build_bloom_predicate(keys_df, key_count := keys_df.count())
    if key_count <= CAPACITY:
        return key_predicate
    return key_predicate & build_bloom_predicate(
        keys_df.select(low_cardinality_key).distinct()
    )


def build_join_prefilter(
    right_df: DataFrame, keys: list[str], low_cardinality_key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that drops as many unmatched rows as possible without a shuffle.

    Intended for rows that will be aggregated and then joined to ``right_df`` anyway.
    """
    keys_df = right_df.selectExpr(*keys)
    if fits_broadcast(keys_df):
        return lambda df: df.join(keys_df, keys, "left_semi")
    condition = may_have_partner(keys_df, keys, low_cardinality_key)
    return lambda df: df.filter(condition)


def add_match_flag(
    left_df: DataFrame, right_df: DataFrame, keys: list[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``: whether the key exists in ``right_df``. Duplicate matches add no rows."""
    keys_df = deduplicate_with_counts(right_df.selectExpr(*keys)).selectExpr(
        *keys, f"true AS {flag_col}"
    )
    return left_df.join(keys_df, keys, "left").withColumn(flag_col, isnotnull(flag_col))


def anti_join(left_df: DataFrame, right_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return rows with no match in ``right_df``, shuffling only that side's distinct keys."""
    return left_df.join(
        deduplicate_with_counts(right_df.selectExpr(*keys)), keys, "left_anti"
    )


def multiply_by_match_count(
    left_df: DataFrame, count: str, right_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Multiply the ``count`` column by the fan-out of a left join with ``right_df``."""
    duplicate_keys_df = deduplicate_with_counts(right_df.selectExpr(*keys)).filter(
        f"{ROW_COUNT_COLUMN} > 1"
    )
    multiplied_count = expr(f"{count} * coalesce({ROW_COUNT_COLUMN}, 1)")
    return (
        left_df.join(duplicate_keys_df, keys, "left")
        .withColumn(count, multiplied_count)
        .drop(ROW_COUNT_COLUMN)
    )
