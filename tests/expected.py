"""Reference results computed with DuckDB and NumPy, and assertions for comparing tables."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from tacklewise.plans.examples import FEATURES
from tacklewise.plans.examples_sql import EXAMPLES_CTE, ID_COLUMNS, WEEK_EXPR
from tacklewise.sources.schemas import COLUMNS, FRAME_KEY


def run_sql(sql: str, source_dir: str) -> pa.Table:
    existing_tables = {path.stem for path in Path(source_dir).glob("*.parquet")}
    with duckdb.connect() as connection:
        for table_name in [*COLUMNS, *(existing_tables & {"documents", "benchmark"})]:
            path = Path(source_dir) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def load_expected_examples(source_dir: str, relation: str = "examples") -> pd.DataFrame:
    """Return the ids, week, features and class of every example, sorted by key."""
    columns = f"{ID_COLUMNS}, {WEEK_EXPR} AS week, {', '.join(FEATURES)}, class"
    sql = f"WITH {EXAMPLES_CTE} SELECT {columns} FROM {relation} ORDER BY {ID_COLUMNS}"
    return run_sql(sql, source_dir).to_pandas()


def load_distinct_examples(source_dir: str) -> pd.DataFrame:
    """Return deduplicated examples sorted by key, with occurrence counts in ``source_rows``."""
    groups = load_expected_examples(source_dir).groupby(
        [*FRAME_KEY, *FEATURES, "class"]
    )
    return groups.size().reset_index(name="source_rows")


def repeat_pandas_rows(df: pd.DataFrame, counts: pd.Series) -> pd.DataFrame:
    return df.loc[df.index.repeat(counts)]


def to_sorted_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(FRAME_KEY, ignore_index=True)


def read_csv_dir(directory: Path) -> pd.DataFrame:
    """Read all CSV part files (with headers) in a directory without using Spark."""
    assert (directory / "_SUCCESS").exists()
    parts = [pd.read_csv(part) for part in sorted(directory.glob("*.csv"))]
    return pd.concat(
        [part for part in parts if len(part)] or parts[:1], ignore_index=True
    )


def principal_axes(
    features: np.ndarray, count: int = 10
) -> tuple[np.ndarray, np.ndarray]:
    """Return all covariance eigenvalues, descending, and the top ``count`` eigenvectors as columns."""
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(features, rowvar=False))
    return eigenvalues[::-1], eigenvectors[:, ::-1][:, :count]


def assert_same_up_to_signs(
    actual: np.ndarray, expected: np.ndarray, within: float
) -> None:
    signs = np.sign((actual * expected).sum(axis=0))
    np.testing.assert_allclose(actual, expected * signs, rtol=0, atol=within)


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit unregularised logistic regression coefficients by Newton's method. The intercept is last."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design_matrix @ coefficients))
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
        )
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (labels - probabilities)
        )
    return coefficients


def predict_logistic_probabilities(
    train_df: pd.DataFrame, df: pd.DataFrame
) -> np.ndarray:
    """Predict probabilities for ``df`` with a logistic model fit on ten PCA components of ``train_df``."""
    train_features = train_df[FEATURES].to_numpy(float)
    _, axes = principal_axes(train_features)
    *coefficients, intercept = fit_logistic(
        train_features @ axes, train_df["class"].to_numpy()
    )
    return 1 / (
        1 + np.exp(-(df[FEATURES].to_numpy(float) @ axes @ coefficients + intercept))
    )


def broken_classifier() -> Estimator:
    """Return a classifier that fails to fit because its features column does not exist."""
    return LogisticRegression(featuresCol="nowhere")


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positive = scores[labels == 1, None]
    negative = scores[labels == 0]
    return ((positive > negative) + (positive == negative) / 2).mean()


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Assert that numeric DataFrames have the same columns and rows as float32, ignoring row order."""
    assert list(actual.columns) == list(expected.columns)
    actual_rows, expected_rows = (
        df.to_numpy(np.float32).tolist() for df in (actual, expected)
    )
    assert sorted(actual_rows) == sorted(expected_rows)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def _sorted_rows(table: pa.Table) -> list[list]:
    return sorted(
        map(list, zip(*(column.to_pylist() for column in table.columns))), key=_sort_key
    )


def _sort_key(value) -> str:
    if isinstance(value, list):
        return "|".join(map(_sort_key, value))
    return f"{value:z.5f}" if isinstance(value, float) else repr(value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
