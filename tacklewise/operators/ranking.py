"""Top-N ranking and running totals that avoid shuffling an entire group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, struct, when, xxhash64

from tacklewise.session import checkpoint

# Sampled boundaries give uneven ranges, so keep them small. There are at most 2**RANGE_BITS ranges.
ROWS_PER_RANGE = 20_000
RANGE_BITS = 18


def top_n_per_group(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    n: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based row number in ``place``.

    Spark keeps only each partition's top rows before the shuffle.
    """
    if not group_cols:
        df = df.orderBy(*order_cols).limit(n)
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def with_running_totals(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    amount_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<amount>``, which includes the current row, and ``total_<amount>`` per group.

    ``order_cols`` sort ascending and must be unique within a group. Rows are range-partitioned
    using sampled boundaries. Cumulative sums are computed within each range, which is the only
    shuffle of the rows, and then offset by the totals of the preceding ranges.
    """
    group_key_expr = f"struct({', '.join([*group_cols, '0 AS whole'])}) AS group_key"
    bucketed_df = _with_range_no(df, struct(*group_cols, *order_cols)).selectExpr(
        "*", group_key_expr
    )
    subtotals_df = bucketed_df.groupBy("group_key", "range_no").agg(
        *[expr(f"sum({amount}) AS {amount}") for amount in amount_cols]
    )
    range_window = "OVER (PARTITION BY group_key ORDER BY range_no)"
    offsets_df = subtotals_df.selectExpr(
        "group_key",
        "range_no",
        *[
            f"sum({amount}) {range_window} - {amount} AS running_{amount}"
            for amount in amount_cols
        ],
        *[
            f"sum({amount}) OVER (PARTITION BY group_key) AS total_{amount}"
            for amount in amount_cols
        ],
    )
    row_window = (
        Window.partitionBy("group_key", "range_no")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{amount}": expr(f"running_{amount}") + F.sum(amount).over(row_window)
        for amount in amount_cols
    }
    return (
        bucketed_df.join(offsets_df, ["group_key", "range_no"])
        .withColumns(running_totals)
        .drop("group_key", "range_no")
    )


def _with_range_no(df: DataFrame, sort_key: Column) -> DataFrame:
    """Add ``range_no``: the number of sampled boundaries <= the row's key, by binary search."""
    keyed_df = checkpoint(df.withColumn("sort_key", sort_key))
    bit_count = min(RANGE_BITS, (keyed_df.count() // ROWS_PER_RANGE).bit_length())
    bucketed_df = keyed_df.withColumn("range_no", lit(0))
    if bit_count:
        sample_df = (
            keyed_df.select("sort_key")
            .orderBy(xxhash64("sort_key"))
            .limit(2**bit_count - 1)
        )
        boundaries = checkpoint(
            sample_df.selectExpr("sort_array(collect_list(sort_key))")
        ).scalar()
        for bit in reversed(range(bit_count)):
            candidate = col("range_no") + 2**bit
            next_range_no = when(
                get(boundaries, candidate - 1) <= col("sort_key"), candidate
            )
            bucketed_df = bucketed_df.withColumn(
                "range_no", coalesce(next_range_no, "range_no")
            )
    return bucketed_df.drop("sort_key")
