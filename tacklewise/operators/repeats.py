"""Deduplicate rows with occurrence counts, and expand the counts back into rows.

Deduplication shrinks large groups of duplicates before a shuffle or join. Expansion numbers the
copies, giving each a unique key for random sampling, and distributes them across partitions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tacklewise.session import checkpoint

ROW_COUNT_COLUMN = "source_rows"
REPEAT_NO_COLUMN = "repeat_no"

MIN_RUN_LENGTH = 5_000
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 1_000_000
TARGET_TASK_COUNT = 64


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return distinct rows with their counts in ``source_rows``, summing any existing counts.

    Rows are grouped as one struct. If grouped by separate columns, the aggregate could share an
    adjacent join's partitioning, which prevents adaptive skew join optimisation.
    """
    row_struct = expr(
        f"struct({', '.join(c for c in df.columns if c != ROW_COUNT_COLUMN)}) AS row"
    )
    count_expr = (
        f"sum({ROW_COUNT_COLUMN})" if ROW_COUNT_COLUMN in df.columns else "count(*)"
    )
    return (
        df.groupBy(row_struct)
        .agg(expr(f"{count_expr} AS {ROW_COUNT_COLUMN}"))
        .selectExpr("row.*", ROW_COUNT_COLUMN)
    )


def estimate_task_count(row_count: int) -> int:
    """Return a cluster-independent task count that favours parallelism and caps rows per task."""
    preferred_count = min(row_count // MIN_ROWS_PER_TASK, TARGET_TASK_COUNT)
    return max(1, preferred_count, math.ceil(row_count / MAX_ROWS_PER_TASK))


def replicate_rows(
    counted_df: DataFrame, keys: Sequence[str], count_expr: str, row_count: int
) -> DataFrame:
    """Replicate each row ``count_expr`` times (at least once), numbered from 1 in ``repeat_no``.

    Copies are shuffled as short runs and exploded afterwards, so no task gets a whole large group.
    Partitioning and row order depend only on ``keys`` and the expected ``row_count``, which makes
    seeded training reproducible regardless of the input partitioning.
    """
    run_length = max(MIN_RUN_LENGTH, math.isqrt(row_count))
    runs_df = counted_df.selectExpr(
        "*", f"explode(sequence(1L, {count_expr}, {run_length})) AS run"
    )
    sequence_expr = f"sequence(run, least(run + {run_length - 1}, {count_expr}))"
    return (
        runs_df.repartition(estimate_task_count(row_count), *keys, "run")
        .sortWithinPartitions(*keys, "run")
        .selectExpr("* EXCEPT (run)", f"explode({sequence_expr}) AS {REPEAT_NO_COLUMN}")
    )


@dataclass(frozen=True)
class CountedRows:
    """A labelled dataset stored as one row per value of ``keys``, with an occurrence count."""

    distinct: DataFrame
    keys: Sequence[str]
    label: str

    @classmethod
    def stored(
        cls, df: DataFrame, keys: Sequence[str], label_col: str
    ) -> "CountedRows":
        """Deduplicate, count and checkpoint ``df`` so later steps do not rescan the sources."""
        return cls(checkpoint(deduplicate_with_counts(df)), keys, label_col)

    @cached_property
    def class_sizes(self) -> dict[int, int]:
        return dict(self.distinct.groupBy(self.label).sum(ROW_COUNT_COLUMN).collect())

    @property
    def row_count(self) -> int:
        return sum(self.class_sizes.values())

    @property
    def has_both_classes(self) -> bool:
        return len(self.class_sizes) == 2

    def where(self, condition: Column | str) -> "CountedRows":
        return replace(self, distinct=self.distinct.filter(condition))

    def rows(self) -> DataFrame:
        """Return one row per occurrence, uniquely identified by the keys and ``repeat_no``."""
        return replicate_rows(
            self.distinct, self.keys, ROW_COUNT_COLUMN, self.row_count
        )
