"""Utilities for document spans: a ``doc_id`` and a half-open word range ``[start, end)``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(
            "doc_id", "start", "end", (col("start") > prev_max_end).alias("after_gap")
        )
        .withColumn("span_no", count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "span_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span_no")
    )


def count_covered_words(merged_spans: DataFrame, col_name: str) -> DataFrame:
    """Sum span lengths per document into ``col_name``. Documents without spans are omitted."""
    return merged_spans.groupBy("doc_id").agg(
        F.sum(col("end") - col("start")).alias(col_name)
    )
