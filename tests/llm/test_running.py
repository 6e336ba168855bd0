"""Tests for behaviour shared by all corpus jobs: batch sizing, deduplication by ID and fault tolerance."""

import pytest

from tacklewise import cli
from tacklewise.llm import queries
from tacklewise.llm.corpus import deduplicate_by_id
from tacklewise.llm.tasks import BATCH_BYTES, map_batches
from tests.expected import assert_same_table
from tests.test_scaling import simulate_executor_loss


def test_map_batches_limits_batch_size_for_long_texts(spark):
    texts_df = spark.range(100, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    sizes = map_batches(
        texts_df, lambda batch: {"size": [batch.nbytes]}, "size long"
    ).collect()
    assert len(sizes) > 1 and max(sizes).size < BATCH_BYTES + 200_000


def test_deduplicate_by_id_keeps_one_whole_row_with_arbitrary_columns(spark):
    df = spark.range(6).selectExpr(
        "nullif(id DIV 4, 1) AS doc_id",
        "IF(id < 3, 'b', 'a') AS text",
        "map(1, id) AS `a.map`",
    )
    assert deduplicate_by_id(df).collect() == [(0, "b", {1: 2})]


@pytest.mark.parametrize("job", [queries.substring_dedup, queries.token_file_export])
def test_results_survive_executor_loss(spark, data_dir, no_broadcasts, job):
    result_df = job(spark, f"{data_dir}/sf0.001")
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_table(result_df, expected)


def test_cli_exposes_all_jobs():
    assert len(cli.discover_jobs([queries])) == 10
    args = cli.build_parser([queries]).parse_args(
        ["substring_dedup", "--source-dir", "corpus"]
    )
    assert (args.job, args.source_dir) == (queries.substring_dedup, "corpus")
