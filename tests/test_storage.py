"""Tests for job output directories, including after reruns and interrupted runs."""

import math

import pandas as pd
import pytest

from tacklewise.plans import (
    cleaning,
    deliveries,
    merging_sql,
    quality_sql,
    storage,
    storage_sql,
)
from tacklewise.plans.examples import FEATURES
from tacklewise.sources.tables import SOURCE_TABLES, read_table
from tests import made_up
from tests.expected import (
    assert_same_rows,
    assert_same_table,
    load_expected_examples,
    read_csv_dir,
    run_sql,
)


def find_parquet_files(directory):
    return set(directory.rglob("*.parquet"))


@pytest.mark.parametrize(
    "job, dataset",
    [
        (cleaning.cleaned_frames_export, "cleaned"),
        (cleaning.enriched_frames_export, "enriched"),
        (deliveries.cleaned_frames_from_csv, "cleaned"),
    ],
)
def test_rerun_overwrites_only_its_own_dataset(
    spark, odd_dir, sample_dir, tmp_path, job, dataset
):
    (tmp_path / "notes.txt").write_text("mine")
    job(spark, sample_dir, str(tmp_path))
    rows = job(spark, odd_dir, str(tmp_path)).toArrow().to_pandas()
    assert_same_rows(read_csv_dir(tmp_path / dataset), rows)
    assert len(rows) == job(spark, odd_dir).count()
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_unmanaged_directory_is_not_overwritten(spark, odd_dir, tmp_path):
    (tmp_path / "plays").mkdir()
    (tmp_path / "plays" / "plays.csv").write_text("mine")
    with pytest.raises(FileExistsError):
        storage.plays_csv_roundtrip(spark, odd_dir, str(tmp_path))
    assert (tmp_path / "plays" / "plays.csv").read_text() == "mine"


def test_job_writes_nothing_if_another_job_owns_a_target_dataset(
    spark, odd_dir, tmp_path
):
    deliveries.cleaned_frames_from_csv(spark, odd_dir, str(tmp_path))
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(
        FileExistsError, match="cleaned does not belong to cleaned_frames_export"
    ):
        cleaning.cleaned_frames_export(spark, odd_dir, str(tmp_path))
    assert set(tmp_path.rglob("*")) == paths_before


def test_cleaning_export_writes_stage_counts(spark, odd_dir, tmp_path):
    cleaning.cleaned_frames_export(spark, odd_dir, str(tmp_path))
    stages = (
        read_csv_dir(tmp_path / "stage_counts")
        .sort_values("stage_no")
        .to_dict("records")
    )
    assert (
        stages
        == run_sql(merging_sql.ROWS_PER_STAGE, odd_dir).sort_by("stage_no").to_pylist()
    )


def test_dense_columns_are_stored_unchanged(spark, odd_dir, tmp_path):
    report = cleaning.drop_sparse_columns(spark, odd_dir, str(tmp_path)).collect()
    dropped = ", ".join(row.column_name for row in report if row.is_dropped)
    sql = f"SELECT * EXCLUDE ({dropped}) FROM tracking LEFT JOIN plays USING (game_id, play_id)"
    assert_same_table(
        spark.read.parquet(str(tmp_path / "frames")), run_sql(sql, odd_dir)
    )


def test_variance_threshold_stores_selected_features_and_label(
    spark, odd_dir, tmp_path
):
    cleaning.variance_threshold(spark, odd_dir, str(tmp_path))
    expected = load_expected_examples(odd_dir)[[*FEATURES, "class"]].drop(
        columns="assist"
    )
    assert_same_rows(pd.read_parquet(tmp_path / "varying"), expected)


def test_weekly_store_removes_stale_partitions(
    spark, odd_dir, one_example_dir, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    storage.weekly_tracking_store(spark, odd_dir, str(tmp_path))
    expected = run_sql(
        "FROM tracking WHERE file_name = 'tracking_week_10.csv'", odd_dir
    )
    assert_same_table(
        spark.read.parquet(str(tmp_path / "tracking_by_week/week=10")), expected
    )
    [summary] = storage.weekly_tracking_store(
        spark, one_example_dir, str(tmp_path)
    ).collect()
    assert summary.row_count == 1


def test_csv_sources_are_converted_to_parquet(spark, csv_dir, delivered_dir, tmp_path):
    profile_df = storage.store_sources(spark, csv_dir, str(tmp_path))
    assert_same_table(profile_df, run_sql(quality_sql.KEY_STATS, delivered_dir))
    for table in SOURCE_TABLES:
        stored_df = read_table(spark, str(tmp_path / "sources"), table)
        assert_same_table(stored_df, run_sql(f"FROM {table}", delivered_dir))


def test_week_reload_leaves_other_partitions_untouched(
    spark, odd_dir, empty_dir, tmp_path
):
    table_dir = tmp_path / "examples"
    week_3_dir = tmp_path / "examples" / "week=3"
    storage.incremental_week_load(spark, odd_dir, str(tmp_path))
    other_files = find_parquet_files(table_dir) - find_parquet_files(week_3_dir)

    assert (
        storage.load_week(spark, empty_dir, 3, str(tmp_path))
        .filter("week = 3")
        .isEmpty()
    )
    # Simulate a partially written file left by an interrupted load.
    (week_3_dir / "part-stopped.parquet").write_bytes(b"PAR1")
    reloaded_df = storage.load_week(spark, odd_dir, 3, str(tmp_path))
    assert_same_table(reloaded_df, run_sql(storage_sql.EXAMPLES_BY_WEEK, odd_dir))
    assert find_parquet_files(table_dir) - find_parquet_files(week_3_dir) == other_files


def test_csv_round_trip_preserves_edge_case_strings_and_doubles(spark, sources):
    doubles = [5e-324, 1.7976931348623157e308, 0.1 + 0.2, -math.inf, None]
    plays = [
        made_up.make_play(
            1, i, play_description=text, expected_points=doubles[i % len(doubles)]
        )
        for i, text in enumerate(
            made_up.generate_adversarial_csv_strings(3000, line_breaks=True)
        )
    ]
    source_dir = sources(plays=plays)
    rows = storage.plays_csv_roundtrip(spark, source_dir).orderBy("play_id").collect()
    assert rows == read_table(spark, source_dir, "plays").collect()
