"""Count the units of a corpus, such as words or n-grams, and sum their values per document.

The lookup table grows with the corpus and cannot be broadcast, and joining every occurrence would
shuffle more data than the text itself. Instead, values for a bounded number of frequent units are
broadcast, and only the remaining occurrences are joined. The sums are exact on both paths.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, size

from tacklewise.llm.ragged import to_list_array, segment_sums
from tacklewise.llm.tasks import Columns, map_batches, map_partitions
from tacklewise.session import Scratch

MAX_COMMON_UNITS = 2**19

# Number of partial counts a task buffers before merging and emitting them.
COUNTS_PER_FLUSH = 2**20


@dataclass(frozen=True)
class UnitExtractor:
    """A unit's SQL type and a function that splits texts into units and per-text offsets."""

    sql_type: str
    split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def count_units(texts: DataFrame, extractor: UnitExtractor) -> DataFrame:
    """Return each distinct ``unit`` in the ``text`` column with its ``count``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            pending.append(pc.value_counts(extractor.split(batch["text"])[0]))
            if sum(map(len, pending)) > COUNTS_PER_FLUSH:
                yield _merge_counts(pending)
                pending = []
        if pending:
            yield _merge_counts(pending)

    partial_counts = map_partitions(
        texts.select("text"), count_partition, f"unit {extractor.sql_type}, count long"
    )
    return partial_counts.groupBy("unit").agg(F.sum("count").alias("count"))


def get_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` top rows of materialised ``counts``, dropping ties that span the limit."""
    # The histogram is small because the distinct counts sum to at most the corpus size.
    histogram = counts.groupBy("count").agg(count("*").alias("units"))
    top_counts = histogram.orderBy(desc("count")).limit(limit + 1).toArrow()
    exceeds_limit = np.cumsum(top_counts["units"].to_numpy()) > limit
    return counts.filter(
        f"count > {top_counts['count'].to_numpy()[exceeds_limit].max(initial=0)}"
    )


def sum_unit_values(
    texts: DataFrame,
    extractor: UnitExtractor,
    common_values: DataFrame,
    get_rare_values: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
) -> DataFrame:
    """Return ``n_units``, ``n_valued`` (units with a value) and the value ``total`` per document.

    ``common_values`` is a bounded lookup table of ``unit`` and ``value``. ``get_rare_values`` takes
    the occurrences of all other units and returns their lookup table, which may omit some units.
    """
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        common_values.toArrow().combine_chunks()
    )

    def sum_common_values(batch: pa.RecordBatch) -> Columns:
        occurrences, offsets = extractor.split(batch["text"])
        encoded = occurrences.dictionary_encode()
        dict_indices = pc.index_in(
            broadcast_lookup.value["unit"], value_set=encoded.dictionary
        )
        dict_values = np.full(len(encoded.dictionary), np.nan)
        dict_values[dict_indices.drop_null()] = broadcast_lookup.value["value"].filter(
            dict_indices.is_valid()
        )
        values = dict_values.take(encoded.indices)
        rare_indices = np.flatnonzero(np.isnan(values))
        values[rare_indices] = 0
        return {
            "doc_id": batch["doc_id"],
            "n_units": np.diff(offsets),
            "common_total": segment_sums(values, offsets),
            "rare": to_list_array(
                occurrences.take(rare_indices), np.searchsorted(rare_indices, offsets)
            ),
        }

    schema = f"doc_id long, n_units long, common_total double, rare array<{extractor.sql_type}>"
    partial_totals = scratch.store(map_batches(texts, sum_common_values, schema))
    rare_units = partial_totals.selectExpr("doc_id", "explode(rare) AS unit")
    rare_totals = (
        rare_units.join(get_rare_values(rare_units.select("unit")), "unit")
        .groupBy("doc_id")
        .agg(count("*").alias("n_found"), F.sum("value").alias("rare_total"))
    )
    return (
        partial_totals.withColumn("rare", size("rare"))
        .join(rare_totals, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_units",
            "n_units - rare + coalesce(n_found, 0) AS n_valued",
            "common_total + coalesce(rare_total, 0) AS total",
        )
    )


def _merge_counts(partial_counts: list[pa.StructArray]) -> Columns:
    values, counts = pa.concat_arrays(partial_counts).flatten()
    encoded = values.dictionary_encode()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(totals, encoded.indices.to_numpy(), counts.to_numpy())
    return {"unit": encoded.dictionary, "count": totals}
