"""Null imputation using per-column fill values or k-nearest neighbours."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tacklewise.operators.neighbours import DONORS_PER_CELL, find_nearest_neighbours

NEIGHBOUR_COUNT = 5

# Columns with a higher percentage of missing values than this are not worth imputing.
MAX_MISSING_PERCENT = 60


def is_sparse(
    missing_count: int, row_count: int, max_percent: int = MAX_MISSING_PERCENT
) -> bool:
    """Return whether the missing percentage exceeds ``max_percent``, using exact arithmetic."""
    return missing_count * 100 > row_count * max_percent


def add_null_count(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add ``filled_values``: each row's number of nulls in ``columns`` before imputation."""
    null_count_expr = " + ".join(
        ["0", *(f"int({column} IS NULL)" for column in columns)]
    )
    return df.selectExpr("*", f"{null_count_expr} AS filled_values")


def impute_nulls(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace nulls with per-column fill values and count the replacements in ``filled_values``."""
    counted_df = add_null_count(df, fill_values)
    return counted_df.fillna(dict(fill_values)) if fill_values else counted_df


def fill_from_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    target_cols: Sequence[str],
    scales: Mapping[str, float],
    count: int = NEIGHBOUR_COUNT,
    cell_size: int = DONORS_PER_CELL,
) -> DataFrame:
    """Impute nulls in ``target_cols`` with the mean of the ``count`` nearest complete rows.

    Distance is Euclidean over the columns in ``scales``, each divided by its scale. Null targets
    are excluded from the distance; a row with a null in any other distance column is not imputed.
    The added ``donors`` column lists the donors' keys and targets, and is null for unimputed rows.
    """
    coordinate_exprs = [
        f"{column} / {float(scale)!r}D AS {column}" for column, scale in scales.items()
    ]
    points_df = df.selectExpr("*", f"struct({', '.join(coordinate_exprs)}) AS point")
    has_predictors = _all_not_null_sql(
        [column for column in scales if column not in target_cols]
    )
    has_all_targets = _all_not_null_sql(target_cols)
    needs_imputation = f"{has_predictors} AND NOT {has_all_targets}"

    recipients_df = points_df.filter(needs_imputation)
    donors_df = points_df.filter(f"{has_predictors} AND {has_all_targets}").selectExpr(
        "point", f"struct({', '.join([*keys, *target_cols])}) AS donor"
    )
    neighbours_df = find_nearest_neighbours(recipients_df, donors_df, count, cell_size)
    imputed_cols = {
        target: expr(
            f"coalesce({target}, aggregate(donors.{target}, 0D, (s, x) -> s + x) / size(donors))"
        )
        for target in target_cols
    }
    imputed_df = (
        recipients_df.join(
            neighbours_df.selectExpr("point", "neighbours.donor AS donors"),
            "point",
            "left",
        )
        .withColumns(imputed_cols)
        .drop("point")
    )
    return imputed_df.unionByName(
        df.filter(f"NOT ({needs_imputation})"), allowMissingColumns=True
    )


def _all_not_null_sql(columns: Sequence[str]) -> str:
    return (
        f"({' AND '.join(['true', *(f'{column} IS NOT NULL' for column in columns)])})"
    )
