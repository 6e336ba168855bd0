"""Deterministic class balancing and train/test splits."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from tacklewise.functions.draws import (
    MAX_POISSON_MEAN,
    poisson_from_uniform,
    md5_bucket,
    uniform,
)
from tacklewise.operators.ranking import with_running_totals
from tacklewise.operators.repeats import (
    REPEAT_NO_COLUMN,
    ROW_COUNT_COLUMN,
    CountedRows,
    replicate_rows,
)

# Default random seeds and the percentage of rows held out for testing.
OVERSAMPLING_SEED = 42
SPLIT_SEED = 37
TEST_PERCENT = 20

COPY_NO_COLUMN = "copy_no"


def find_minority_class(class_sizes: dict[int, int]) -> int:
    """Return the class with the fewest rows, breaking ties by the lowest label."""
    return min(class_sizes, key=lambda label: (class_sizes[label], label), default=0)


def oversample(counted_rows: CountedRows, seed: int = OVERSAMPLING_SEED) -> DataFrame:
    """Balance two classes in expectation by sampling minority rows with replacement.

    Every occurrence is returned once with ``copy_no`` 0, and each minority occurrence gets an
    independent Poisson number of copies. The keys, ``repeat_no`` and ``copy_no`` identify a row.
    A large sampling ratio is split into several draws, so even a single row's copies are
    generated across many tasks.
    """
    minority_class, minority_count, majority_count = _measure_class_imbalance(
        counted_rows
    )
    sampling_ratio = (majority_count - minority_count) / minority_count
    num_draws = max(1, math.ceil(sampling_ratio / MAX_POISSON_MEAN))
    is_minority = f"{counted_rows.label} = {minority_class}"
    draws_df = replicate_rows(
        counted_rows.distinct,
        counted_rows.keys,
        f"{ROW_COUNT_COLUMN} * IF({is_minority}, {num_draws}, 1)",
        2 * majority_count,
    ).withColumn("draw", uniform([*counted_rows.keys, REPEAT_NO_COLUMN], seed))
    return (
        draws_df.withColumn(
            "copies", poisson_from_uniform("draw", sampling_ratio / num_draws)
        )
        .selectExpr(
            "* EXCEPT (draw, copies)",
            f"explode(sequence(0, IF({is_minority}, copies, 0))) AS {COPY_NO_COLUMN}",
        )
        .filter(f"{COPY_NO_COLUMN} > 0 OR {REPEAT_NO_COLUMN} <= {ROW_COUNT_COLUMN}")
    )


def balance_exactly(
    counted_rows: CountedRows, seed: int = OVERSAMPLING_SEED
) -> DataFrame:
    """Return the distinct rows with ``balanced_rows``, their target count for equal class sizes.

    All minority occurrences are replicated equally. The remainder is assigned to the first
    occurrences when ordered by a hash of their keys.
    """
    minority_class, minority_count, majority_count = _measure_class_imbalance(
        counted_rows
    )
    multiplier, remainder = divmod(majority_count, minority_count)
    is_minority = f"{counted_rows.label} = {minority_class}"
    columns = counted_rows.distinct.columns
    order_by = [uniform(counted_rows.keys, seed), *counted_rows.keys]
    cumulative_df = with_running_totals(
        counted_rows.distinct.filter(is_minority), order_by, [ROW_COUNT_COLUMN]
    )
    extra_rows_expr = f"greatest(0, least({ROW_COUNT_COLUMN}, {remainder} - (running_{ROW_COUNT_COLUMN} - {ROW_COUNT_COLUMN})))"
    minority_df = cumulative_df.selectExpr(
        *columns,
        f"{ROW_COUNT_COLUMN} * {multiplier} + {extra_rows_expr} AS balanced_rows",
    )
    majority_df = counted_rows.distinct.filter(f"NOT {is_minority}")
    return minority_df.unionByName(
        majority_df.selectExpr(*columns, f"{ROW_COUNT_COLUMN} AS balanced_rows")
    )


def random_split(
    id_columns: Sequence[str],
    test_percent: float = TEST_PERCENT,
    seed: int = SPLIT_SEED,
) -> Column:
    """Return a column that assigns 'train' or 'test' independently per ``id_columns`` value."""
    return when(uniform(id_columns, seed) < test_percent / 100, "test").otherwise(
        "train"
    )


def split_by_key_hash(
    df: DataFrame, keys: Sequence[str], test_percent: int = TEST_PERCENT
) -> DataFrame:
    """Add ``bucket`` and ``split`` from a hash of the keys, so both are stable across loads."""
    return df.withColumn("bucket", md5_bucket(keys)).selectExpr(
        "*", f"IF(bucket < {100 - test_percent}, 'train', 'test') AS split"
    )


def _measure_class_imbalance(counted_rows: CountedRows) -> tuple[int, int, int]:
    """Return the minority class, its size and the majority size. Empty input counts as balanced."""
    class_sizes = counted_rows.class_sizes
    if len(class_sizes) > 2:
        raise ValueError(
            f"Balancing needs at most two classes; {counted_rows.label} has {len(class_sizes)}."
        )
    return (
        find_minority_class(class_sizes),
        min(class_sizes.values(), default=1),
        max(class_sizes.values(), default=1),
    )
