"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tacklewise.session import create_report_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "start end offset length count row words gaps group_id digest token term position ids shard"
    " score rejected host template payload original partition place unit value n_words"
    " sequence_id bytes_before"
).split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions and ``CONFLICTING_COLUMN_NAMES`` as extra columns."""
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    return (
        create_report_df(spark, rows, schema)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank, non-ASCII and very long texts, and null and duplicate ids."""
    return [
        (-3, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "Émile ÉMILE İ 日本語\u00a0🙂 \x00 <|endoftext|>"),
        (904, generate_text(904, 30_000)),
        (905, "x" * 20_000),
        (906, "a repeated row"),
        (906, "a repeated row"),
        (907, "an id with two texts"),
        (907, "the greater of two texts"),
        (907, None),
        (None, "a row without an id"),
        (2**62, "  the last\n\ndocument "),
    ]


def texts_by_id(rows: Iterable[Sequence]) -> dict[int, str]:
    """Map each non-null id, in ascending order, to its maximum text, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def read_stored_rows(directory: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{directory}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def collect_by_id(df: DataFrame) -> dict:
    """Collect a dict that maps the first column, which must be unique, to the remaining values."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in rows}
