"""Test job query plans with broadcast joins disabled and with skewed join keys."""

import json
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tacklewise.operators import blocks, bloom, joins
from tacklewise.operators.ranking import with_running_totals
from tacklewise.operators.repeats import replicate_rows, estimate_task_count
from tacklewise.plans import (
    balancing,
    baselines,
    cleaning,
    features,
    imputation,
    leaderboards,
    merging,
    quality,
    storage,
)
from tacklewise.plans.examples import read_examples
from tacklewise.session import OPEN_FILES_SETTING
from tacklewise.streaming.leaderboards import stream_leaderboards
from tacklewise.streaming.tables import stream_cleaned_frames
from tests import made_up
from tests.expected import assert_same_table, run_sql
from tests.test_jobs_against_sql import SQL_BY_JOB

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return capture_plan


@pytest.fixture
def tasks_of(spark, tmp_path_factory):
    """Provide a function that runs a job and returns its result and task metrics."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )

    def run_with_metrics(job, *dirs: str) -> tuple:
        log_dir = tmp_path_factory.mktemp("events")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            result = job(spark, *dirs)
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "log").read_bytes().splitlines())
        return result, [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]

    return run_with_metrics


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory, odd_tables):
    """Write skewed sources: most frames share one attempt, and most plays one game situation."""
    skewed_frames = [
        made_up.make_frame(50, 1, 3, i, dis=i / 30_000) for i in range(30_000)
    ]
    skewed_plays = [made_up.make_play(51, i, pass_length="NA") for i in range(10_000)]
    tables = {
        **odd_tables,
        "tracking": odd_tables["tracking"] + skewed_frames,
        "plays": [*odd_tables["plays"], made_up.make_play(50, 1), *skewed_plays],
        "tackles": [*odd_tables["tackles"], made_up.make_tackle(50, 1, 3)],
    }
    return made_up.write_sources(tmp_path_factory.mktemp("hot"), tables, parts=8)


@pytest.mark.parametrize(
    "job",
    [
        leaderboards.tackle_leaderboards,
        leaderboards.event_leaderboards,
        leaderboards.leaderboards_from_csv,
        quality.unmatched_tackles,
        merging.merged_frames,
        merging.cleaning_stage_funnel,
        baselines.auc_exact,
        stream_cleaned_frames,
        stream_leaderboards,
    ],
)
def test_results_match_sql_without_broadcast_joins(spark, odd_dir, configure, job):
    configure(LARGE_DATA_CONF)
    assert_same_table(job(spark, odd_dir), run_sql(SQL_BY_JOB[job], odd_dir))


@pytest.mark.parametrize(
    "job, hot_joins",
    [
        (features.feature_vectors_json, 1),
        (balancing.class_balance, 1),
        (baselines.binary_metrics, 1),
        (cleaning.labelled_frames, 2),
        (cleaning.player_body_measures, 1),
        (merging.merged_frames, 1),
        (imputation.impute_knn, 1),
    ],
)
def test_aqe_splits_skewed_join_partitions(
    spark, hot_dir, configure, plan_of, job, hot_joins
):
    configure(LARGE_DATA_CONF)
    df = job(spark, hot_dir)
    df.toArrow()
    assert plan_of(df).count("skew=true") == hot_joins


def test_read_examples_prunes_columns_and_pushes_down_filters(spark, odd_dir, plan_of):
    plan = plan_of(read_examples(spark, odd_dir), "formatted")
    column_counts = [
        schema.count(":") for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]
    assert sorted(column_counts) == [7, 8, 14]
    assert "Not(EqualTo(play_nullified_by_penalty,Y))" in plan
    assert "Or(EqualTo(tackle,1),EqualTo(missed_tackle,1))" in plan
    assert not re.search("Outer|Python|Cartesian|NestedLoop", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, plan_of):
    leaderboards_df = leaderboards.tackle_leaderboards(spark, odd_dir)
    assert re.search("WindowGroupLimit.*Partial", plan_of(leaderboards_df))
    assert "TakeOrderedAndProject" in plan_of(quality.tracking_preview(spark, odd_dir))


def count_shuffles_above_tracking_scans(plan: str) -> list[int]:
    """Return the number of shuffles above each tracking scan in a printed query plan."""
    lineage, counts = [], []
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        lineage = [*[entry for entry in lineage if entry[0] < depth], (depth, node)]
        if re.search(r"FileScan parquet \[[^]]*frame_id", node):
            counts.append(sum(node.startswith("Exchange") for _, node in lineage))
    return counts


@pytest.mark.parametrize("job", [read_examples, merging.merged_frames])
def test_tracking_is_shuffled_once(spark, odd_dir, configure, plan_of, job):
    configure(LARGE_DATA_CONF)
    assert count_shuffles_above_tracking_scans(plan_of(job(spark, odd_dir))) == [1]


def test_read_examples_prefilters_frames_before_shuffle(
    spark, large_dir, configure, monkeypatch
):
    configure(LARGE_DATA_CONF)
    predicates = []

    def capture_predicate(*args):
        predicates.append(joins.may_have_partner(*args))
        return predicates[-1]

    monkeypatch.setattr("tacklewise.plans.examples.may_have_partner", capture_predicate)
    example_count = read_examples(spark, large_dir).count()
    tracking = spark.read.parquet(f"{large_dir}/tracking.parquet")
    assert (
        example_count <= tracking.filter(*predicates).count() < 0.04 * tracking.count()
    )


@pytest.mark.parametrize("most_words, most_rows", [(1000, 2200), (2, 50_000)])
def test_saturated_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, most_words, most_rows
):
    monkeypatch.setattr(bloom, "MAX_WORDS", most_words)
    monkeypatch.setattr(joins, "CAPACITY", 3 * most_words)
    df = spark.range(100_000).selectExpr("id", "int(id % 2) AS side")
    filtered = df.filter(
        joins.may_have_partner(df.filter("id % 100 = 0"), ["id", "side"], "side")
    )
    assert (
        filtered.filter("id % 100 = 0").count() == 1000
        and filtered.count() <= most_rows
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_selective_join_matches_standard_join(spark, configure, how):
    configure(LARGE_DATA_CONF)
    df = spark.range(500).selectExpr("int(nullif(id, 7)) AS id")
    small_df = spark.range(0, 600, 50).selectExpr("id", "-id AS mark")
    assert_same_table(
        joins.selective_join(df, small_df, ["id"], how), df.join(small_df, "id", how)
    )


def test_training_task_count_depends_only_on_row_count():
    assert [estimate_task_count(n) for n in (0, 99_999, 10**6, 10**7, 10**9)] == [
        1,
        1,
        20,
        64,
        1000,
    ]


def test_replicated_rows_are_distributed_across_partitions(spark):
    counts_df = spark.range(1).selectExpr("id", "3000000L AS copies")
    replicated = replicate_rows(counts_df, ["id"], "copies", 3_000_000)
    sizes = [
        size for _, size in replicated.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 3_000_000 and max(sizes) < 1_200_000
    assert (
        replicated.groupBy().sum("repeat_no").first()[0] == 3_000_000 * 3_000_001 // 2
    )


def test_running_totals_accumulate_across_ranges(
    spark, configure, plan_of, monkeypatch
):
    configure(LARGE_DATA_CONF)
    monkeypatch.setattr("tacklewise.operators.ranking.ROWS_PER_RANGE", 100)
    df = spark.range(2000).selectExpr(
        "id", "nullif(id % 3, 0) AS team", "id % 7 AS amount"
    )
    totals = with_running_totals(df, [-col("id")], ["amount"], ["team"])
    assert not re.search("SinglePartition|rangepartitioning", plan_of(totals))
    result = totals.toArrow().to_pandas().sort_values("id", ascending=False)
    amounts = result.groupby("team", dropna=False).amount
    assert len(result) == 2000
    np.testing.assert_array_equal(result.running_amount, amounts.cumsum())
    np.testing.assert_array_equal(result.total_amount, amounts.transform("sum"))


def simulate_executor_loss(spark) -> None:
    """Discard executor-local state: shuffle output and cached blocks."""
    context = spark.sparkContext._jsc
    spark_env = context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job",
    [
        balancing.balanced_train_test_export,
        balancing.oversample_exact,
        baselines.roc_points,
        imputation.impute_knn,
    ],
)
def test_results_survive_executor_loss(spark, odd_dir, configure, job):
    configure(LARGE_DATA_CONF)
    df = job(spark, odd_dir)
    expected = df.toArrow()
    simulate_executor_loss(spark)
    assert_same_table(df, expected)


@pytest.mark.parametrize("open_files", ["0", "4"])
def test_weekly_partitions_are_written_without_buffering_rows(
    spark, sources, configure, tasks_of, open_files
):
    configure({OPEN_FILES_SETTING: open_files})
    file_names = ["late.csv", *(f"tracking_week_{week}.csv" for week in range(19))]
    source_dir = sources(
        tracking=[
            made_up.make_frame(frame_id=i, file_name=file_names[i % 20])
            for i in range(1000)
        ]
    )
    job = storage.weekly_tracking_store
    summary, tasks = tasks_of(job, source_dir)
    write_tasks = [task for task in tasks if task["Output Metrics"]["Records Written"]]
    assert {task["Peak Execution Memory"] for task in write_tasks} == {0}
    assert_same_table(summary, run_sql(SQL_BY_JOB[job], source_dir))
    assert spark.conf.get(OPEN_FILES_SETTING) == open_files


def test_join_to_plays_shuffles_compressed_frames(
    spark, sample_dir, configure, tasks_of
):
    configure(LARGE_DATA_CONF)
    _, tasks = tasks_of(cleaning.drop_sparse_columns, sample_dir)
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    frame_count = sum(task["Output Metrics"]["Records Written"] for task in tasks)
    assert frame_count == run_sql("FROM tracking", sample_dir).num_rows
    assert shuffle_bytes < 45 * frame_count


@pytest.mark.parametrize(
    "source, held", [("odd_dir", "odd_dir"), ("csv_dir", "delivered_dir")]
)
def test_drop_sparse_columns_output_matches_sql_without_broadcast_joins(
    spark, request, configure, monkeypatch, tmp_path, source, held
):
    configure(LARGE_DATA_CONF)
    monkeypatch.setattr(blocks, "MIN_ROWS_PER_KEY", 0)
    source_dir, reference_dir = map(request.getfixturevalue, (source, held))
    report = cleaning.drop_sparse_columns(spark, source_dir, str(tmp_path)).collect()
    dropped = ", ".join(row.column_name for row in report if row.is_dropped)
    sql = f"SELECT * EXCLUDE ({dropped}) FROM tracking LEFT JOIN plays USING (game_id, play_id)"
    assert_same_table(
        spark.read.parquet(str(tmp_path / "frames")), run_sql(sql, reference_dir)
    )


@pytest.mark.parametrize(
    "game, is_packed", [("id DIV 3000", True), ("id % 997", False)]
)
def test_left_join_in_blocks_matches_standard_join(
    spark, configure, plan_of, monkeypatch, tmp_path, game, is_packed
):
    """Cover null, duplicate and unmatched join keys, and Arrow batch and file split boundaries."""
    configure(
        {**LARGE_DATA_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "700"}
    )
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 2500)
    join_keys = ["game_id", "play_id"]
    spark.range(12_000, numPartitions=2).selectExpr(
        "IF(id % 11 = 0, double('inf'), id / 8) AS dis",
        f"nullif({game}, 1) AS game_id",
        "nullif(id % 4, 1) AS play_id",
    ).write.option("parquet.block.size", 8192).parquet(str(tmp_path / "rows"))
    left_df = spark.read.parquet(str(tmp_path / "rows"))
    right_df = spark.range(14).selectExpr(
        "nullif(id % 3, 1) AS game_id",
        "nullif(id DIV 3 % 3, 1) AS play_id",
        "hex(id) AS note",
    )
    joined = blocks.left_join_in_blocks(left_df, right_df, join_keys)
    assert ("MapInArrow" in plan_of(joined)) == is_packed
    assert_same_table(joined, left_df.join(right_df, join_keys, "left"))


def test_plays_and_tackles_are_read_once_for_all_weeks(spark, sources, tasks_of):
    play_count, tackle_count = 5000, 3000
    source_dir = sources(
        tracking=[
            made_up.make_frame(week, file_name=f"tracking_week_{week}.csv")
            for week in (1, 2, 3)
        ],
        plays=[made_up.make_play(game) for game in range(play_count)],
        tackles=[
            made_up.make_tackle(game, 1 if game < 10 else 2)
            for game in range(tackle_count)
        ],
    )
    job = storage.incremental_week_load
    result, tasks = tasks_of(job, source_dir)
    rows_read = [task["Input Metrics"]["Records Read"] for task in tasks]
    assert rows_read.count(play_count) == rows_read.count(tackle_count) == 1
    assert_same_table(result, run_sql(SQL_BY_JOB[job], source_dir))
