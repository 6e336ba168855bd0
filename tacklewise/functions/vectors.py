"""Expressions for vectors stored as one column per dimension."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def double_array(columns: Sequence[str]) -> Column:
    """Combine the columns into a dense array of doubles."""
    return expr(
        f"CAST(array({', '.join(f'double({c})' for c in columns)}) AS ARRAY<DOUBLE>)"
    )


def squared_distance(columns: Sequence[str], point: Sequence[float]) -> Column:
    """Compute the squared Euclidean distance from each row to a fixed point."""
    diffs = [
        f"{column} - {float(coord)!r}D"
        for column, coord in zip(columns, point, strict=True)
    ]
    return expr(" + ".join(f"pow({diff}, 2)" for diff in diffs))
