"""Number lines and reassemble multiline records across file splits without a full shuffle.

The functions take a text scan and return ``file_path`` and ``line_text``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    xxhash64,
)

# At 16 bytes per 128 MB split, this is a 32 MB broadcast for 256 TB of text.
MAX_BROADCAST_SPLITS = 2_000_000

SPLIT_KEY = ["file_path", "split_start"]
SPLIT_RUNNING_WINDOW = "OVER (PARTITION BY file_path ORDER BY split_start)"
HAS_ODD_QUOTES = """(length(line_text) - length(replace(line_text, '"'))) % 2 = 1"""

# Matches lines that start with an id and whose quotes are paired or inside unquoted fields (6'4").
STRAY_QUOTES_ONLY_PATTERN = r'\A[0-9]++(?:,(?:"(?:[^"]++|"")*+"|(?!")[^,]*+))*+\z'


def select_lines(text: DataFrame) -> DataFrame:
    return text.selectExpr("_metadata.file_path", "value AS line_text")


def select_numbered_lines(text: DataFrame) -> DataFrame:
    """Return the lines with a ``line_no`` that starts at 1 in each file.

    The first scan counts the lines per split to compute the offsets that the second scan applies.
    """
    lines = _with_split_position(text).withColumn("split", xxhash64(*SPLIT_KEY))
    split_offsets = (
        lines.groupBy(*SPLIT_KEY, "split")
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .selectExpr(
            "split", f"sum(lines) {SPLIT_RUNNING_WINDOW} - last_position AS shift"
        )
    )
    # Upper bound on the split count: at most one partial split per file and one full split per partition.
    if len(text.inputFiles()) + text.rdd.getNumPartitions() <= MAX_BROADCAST_SPLITS:
        split_offsets = broadcast(split_offsets)
    offset_expr = (
        "coalesce(shift, raise_error(concat(file_path, ' was split in two ways.')))"
    )
    return lines.join(split_offsets, "split", "left").selectExpr(
        "file_path", f"position + {offset_expr} AS line_no", "line_text"
    )


def rejoined_lines(
    text: DataFrame, mark_records: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return LF-delimited CSV lines with each multiline record merged into one row.

    ``mark_records`` adds an ``is_record`` column. A line that is a valid record with no unclosed
    quotes is never merged. Within each run of consecutive remaining lines, the span from one line
    with an unbalanced quote through the next is merged if it forms a valid record; all other lines
    are returned unchanged. A malformed line therefore cannot corrupt a valid record, and only the
    incomplete lines are shuffled.
    """
    marked = mark_records(
        _strip_carriage_return(
            _with_split_position(text).withColumn("raw", col("line_text"))
        )
    )
    has_no_open_quote = ~expr(HAS_ODD_QUOTES) | col("line_text").rlike(
        STRAY_QUOTES_ONLY_PATTERN
    )
    lines = marked.withColumn("is_whole", col("is_record") & has_no_open_quote)

    run_window = Window.partitionBy("file_path", "run")
    candidate_records = (
        _group_consecutive_fragments(lines)
        .withColumn(
            "stretch",
            count_if(expr(HAS_ODD_QUOTES)).over(run_window.orderBy("line_no")),
        )
        .groupBy("file_path", "run", "stretch")
        .agg(
            expr(
                "sort_array(collect_list(struct(line_no, line_text))).line_text AS parts"
            )
        )
        .withColumn(
            "closing", lead(col("parts")[0]).over(run_window.orderBy("stretch"))
        )
        .withColumn("line_text", expr(r"concat_ws('\n', parts, closing)"))
    )
    reassembled = (
        mark_records(_strip_carriage_return(candidate_records))
        .withColumn("joins", expr("is_record AND stretch > 0 AND closing IS NOT NULL"))
        .withColumn(
            "taken",
            lag("joins", 1, False).over(run_window.orderBy("stretch")).cast("int"),
        )
        .withColumn("parts", expr("slice(parts, 1 + taken, size(parts))"))
        .withColumn("parts", expr("IF(joins AND taken = 0, array(line_text), parts)"))
        .selectExpr("file_path", "explode(parts) AS line_text")
    )
    return (
        lines.filter("is_whole")
        .select(*reassembled.columns)
        .union(_strip_carriage_return(reassembled))
    )


def rejoined_where_needed(
    text: DataFrame, mark_records: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the same result as ``rejoined_lines``, faster when few files have multiline records.

    An eager first scan only counts quotes. Files with no unbalanced quotes on any line have
    nothing to merge, so their lines are not parsed here.
    """
    unbalanced_lines = select_lines(text).filter(
        col("line_text").contains('"') & expr(HAS_ODD_QUOTES)
    )
    paths_to_rejoin = [
        row.file_path
        for row in unbalanced_lines.select("file_path").distinct().collect()
    ]
    needs_rejoin = col("_metadata.file_path").isin(paths_to_rejoin)
    lines = _strip_carriage_return(select_lines(text.filter(~needs_rejoin)))
    return (
        lines.union(rejoined_lines(text.filter(needs_rejoin), mark_records))
        if paths_to_rejoin
        else lines
    )


def _with_split_position(text: DataFrame) -> DataFrame:
    return text.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )


def _strip_carriage_return(lines: DataFrame) -> DataFrame:
    strip_expr = r"IF(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    return lines.withColumn("line_text", expr(strip_expr))


def _group_consecutive_fragments(lines: DataFrame) -> DataFrame:
    """Return incomplete lines with their ``line_no`` and a ``run`` id shared by consecutive lines."""
    fragment_expr = "IF(is_whole, NULL, struct(position, raw AS line_text))"
    return (
        lines.groupBy(*SPLIT_KEY)
        .agg(
            count("*").alias("lines"),
            F.max("position").alias("last_position"),
            expr(f"sort_array(collect_list({fragment_expr})) AS fragments"),
        )
        .selectExpr(
            "file_path",
            "fragments",
            f"sum(lines) {SPLIT_RUNNING_WINDOW} - last_position AS shift",
            f"sum(size(fragments)) {SPLIT_RUNNING_WINDOW} - size(fragments) AS earlier",
        )
        .selectExpr(
            "* EXCEPT (fragments)", "posexplode(fragments) AS (number, fragment)"
        )
        .selectExpr(
            "file_path",
            "fragment.position + shift AS line_no",
            "fragment.position + shift - earlier - number AS run",
            "fragment.line_text",
        )
    )
