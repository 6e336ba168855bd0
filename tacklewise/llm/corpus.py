"""Corpus table access, and the handling of null and duplicate ids shared by all operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct


def read_corpus_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read all columns of ``documents``, ``pages``, ``embeddings`` or ``benchmark``."""
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id, dropping rows with a null id.

    Among duplicates, the row with the greatest ``content_col`` is kept, with ties broken by the
    other columns. If there are no duplicates, only the ids are shuffled, for the uniqueness check.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return df
    sort_key = struct(content_col, struct("*").cast("string"))
    return (
        df.groupBy(id_col)
        .agg(max_by(struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def get_document_texts(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated by id. Null texts become empty strings."""
    columns = ("bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text")
    return deduplicate_by_id(documents.selectExpr(*columns))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
