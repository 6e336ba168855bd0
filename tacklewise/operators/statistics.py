"""Multi-column statistics, each computed in a single pass with map-side aggregation."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    expr,
    get,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    shiftright,
    spark_partition_id,
    when,
)

from tacklewise.functions.vectors import double_array
from tacklewise.operators.ranking import with_running_totals

# At this sketch size, the normalised rank error is within 0.04% with 99% confidence and
# practically never reaches 0.1%.
SKETCH_SIZE = 8192
SKETCH_MERGE_GROUPS = 512


def summarise(
    rows: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute summary statistics per group and ``column_name``.

    Returns ``row_count``, the non-null count ``present``, ``mean`` and sample ``variance``.
    A constant column gets its exact value as the mean and a variance of exactly 0, which
    floating-point sums do not guarantee.
    """
    is_constant = "min(value) = max(value)"
    summary_df = (
        _unpivot(rows, columns, group_by)
        .groupBy(*group_by, "position")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(value) AS present"),
            expr(f"IF({is_constant}, min(value), avg(value)) AS mean"),
            expr(
                f"IF({is_constant} AND count(value) > 1, 0D, var_samp(value)) AS variance"
            ),
        )
    )
    return summary_df.withColumn(
        "column_name", _column_name_at("position", columns)
    ).drop("position")


def collect_column_summaries(rows: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Collect ``summarise`` results by column in the given order, with defaults for empty input."""
    summaries = {row.column_name: row for row in summarise(rows, columns).collect()}
    empty_summary = Row(row_count=0, present=0, mean=None, variance=None)
    return {column: summaries.get(column, empty_summary) for column in columns}


def select_columns_by_variance(
    summaries: dict[str, Row],
    exempt_columns: Collection[str] = (),
    threshold: float = 0.0,
) -> list[str]:
    """Return the columns that are exempt or whose variance exceeds ``threshold``."""
    return [
        column
        for column, summary in summaries.items()
        if column in exempt_columns
        or (summary.variance is not None and summary.variance > threshold)
    ]


def compute_key_stats(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with ``row_count``, the exact ``distinct_keys`` and ``null_key_rows``.

    The last key column must be an integer. Each range of 64 consecutive values is packed into a
    bitmap, so the shuffle moves one row per range instead of one per frame.
    """
    *leading_keys, last_key = keys
    bit_mask_expr = f"shiftleft(1L, int(coalesce({last_key}, 0) & 63))"
    bitmaps_df = rows.groupBy(
        *leading_keys, shiftright(last_key, 6).alias(last_key)
    ).agg(expr("count(*) AS row_count"), expr(f"bit_or({bit_mask_expr}) AS bits"))
    has_null = " OR ".join(f"{column} IS NULL" for column in keys)
    return bitmaps_df.selectExpr(
        "sum(row_count) AS row_count",
        "sum(bit_count(bits)) AS distinct_keys",
        f"sum(row_count) FILTER (WHERE {has_null}) AS null_key_rows",
    ).fillna(0)


def means(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column, omitting all-null columns."""
    [means_row] = rows.selectExpr(
        *[f"avg({column}) AS {column}" for column in columns]
    ).collect()
    return {
        column: mean for column, mean in means_row.asDict().items() if mean is not None
    }


def compute_modes(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mode of each column (the smallest on a tie), omitting all-null columns."""
    mode_expr = expr("min(struct(-frequency, value)).value")
    mode_rows = (
        _value_counts(rows, columns).groupBy("position").agg(mode_expr).collect()
    )
    return {columns[position]: mode for position, mode in mode_rows}


def medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column, omitting all-null columns.

    Spark's built-in ``median`` gathers all of a column's distinct values in one task. This keeps
    them distributed and uses cumulative counts to find the one or two middle values.
    """
    if not columns:
        return {}
    cumulative_df = with_running_totals(
        _value_counts(rows, columns), ["value"], ["frequency"], ["position"]
    )
    middle_values_df = cumulative_df.filter(
        "total_frequency BETWEEN 2 * (running_frequency - frequency) AND 2 * running_frequency"
    )
    median_rows = middle_values_df.groupBy("position").avg("value").collect()
    return {columns[position]: median for position, median in median_rows}


def approximate_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return each column's approximate quantiles at ``probabilities``, omitting all-null columns.

    Every task builds one randomised KLL sketch per column. The sketches are merged in two stages,
    so no single task receives them all.
    """
    sketches_df = rows.groupBy(spark_partition_id() % SKETCH_MERGE_GROUPS).agg(
        *[
            kll_sketch_agg_double(column, SKETCH_SIZE).alias(column)
            for column in columns
        ]
    )

    def build_quantiles_expr(column: str) -> Column:
        merged_sketch = kll_merge_agg_double(column, SKETCH_SIZE)
        ranks = double_array([repr(probability) for probability in probabilities])
        has_values = kll_sketch_get_n_double(merged_sketch) > 0
        return when(
            has_values, kll_sketch_get_quantile_double(merged_sketch, ranks)
        ).alias(column)

    [quantiles_row] = sketches_df.agg(*map(build_quantiles_expr, columns)).collect()
    return {
        column: values for column, values in quantiles_row.asDict().items() if values
    }


def approximate_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's median within 0.1% rank error, omitting all-null columns."""
    return {
        name: value
        for name, [value] in approximate_quantiles(rows, columns, [0.5]).items()
    }


def compute_correlations(
    rows: DataFrame, columns: Sequence[str], other_columns: Sequence[str]
) -> DataFrame:
    """Compute pairwise sample covariance and Pearson correlation between two lists of columns.

    The columns must have no missing values. A pair with a constant column has covariance 0 and
    null correlation. Both are null for a single row, and empty input returns no pairs.
    """
    all_columns = list(dict.fromkeys([*columns, *other_columns]))
    other_exprs = [
        f"double({column}) AS other_{i}" for i, column in enumerate(other_columns)
    ]
    covariance_structs = ", ".join(
        f"struct('{column}' AS column_b, covar_samp(value, other_{i}) AS covariance)"
        for i, column in enumerate(other_columns)
    )
    stddev_a_expr = "IF(min(value) = max(value), 0D, stddev_samp(value))"
    stddev_b_expr = (
        "max(IF(column_a = column_b, deviation_a, NULL)) OVER (PARTITION BY column_b)"
    )
    # cov(a, b) and cov(b, a) round differently, so use their maximum to keep the result symmetric.
    symmetric_cov_expr = (
        "max(covariance) OVER (PARTITION BY sort_array(array(column_a, column_b)))"
    )
    pairs_df = (
        _unpivot(rows, all_columns, other_exprs)
        .groupBy("position")
        .agg(
            expr(f"{stddev_a_expr} AS deviation_a"),
            expr(f"array({covariance_structs}) AS pairs"),
        )
        .withColumn("column_a", _column_name_at("position", all_columns))
        .selectExpr("column_a", "deviation_a", "inline(pairs)")
        .withColumns(
            {"deviation_b": expr(stddev_b_expr), "covariance": expr(symmetric_cov_expr)}
        )
        .filter(col("column_a").isin(*columns))
    )
    stddev_product = "deviation_a * deviation_b"
    return pairs_df.selectExpr(
        "column_a",
        "column_b",
        f"IF({stddev_product} = 0 AND covariance IS NOT NULL, 0D, covariance) AS covariance",
        f"IF({stddev_product} > 0, greatest(-1D, least(1D, covariance / ({stddev_product}))), NULL) AS correlation",
    )


def _unpivot(
    rows: DataFrame, columns: Sequence[str], passthrough_exprs: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per value, so one small aggregation handles any number of columns."""
    exploded = posexplode(double_array(columns)).alias("position", "value")
    return rows.select(*map(expr, passthrough_exprs), exploded)


def _value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    values_df = _unpivot(rows, columns).filter("value IS NOT NULL")
    return values_df.groupBy("position", "value").agg(expr("count(*) AS frequency"))


def _column_name_at(position_column: str, columns: Sequence[str]) -> Column:
    return get(lit(list(columns)), position_column)
