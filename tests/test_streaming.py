"""Tests for streaming jobs that receive files incrementally and restart between arrivals."""

import os
import time
from pathlib import Path

import numpy as np
import pytest

from tacklewise.plans import (
    deliveries,
    deliveries_sql,
    predictions,
    storage,
    storage_sql,
)
from tacklewise.streaming import leaderboards, leaderboards_sql, tables, tables_sql
from tests import made_up
from tests.expected import (
    assert_same_table,
    load_expected_examples,
    to_sorted_pandas,
    predict_logistic_probabilities,
    run_sql,
)

# Maps each streaming job to its source table and the SQL for its expected result.
STREAMS = {
    tables.stream_weekly_ingest: ("csv_lines", deliveries_sql.TRACKING_RECORDS),
    tables.stream_cleaned_frames: ("tracking", tables_sql.EXAMPLES_WITH_IDS),
    leaderboards.stream_leaderboards: (
        "tracking",
        leaderboards_sql.TRACKED_FRAME_LEADERBOARDS,
    ),
}


def write_source_file(source_dir: str, table: str, rows: list[dict], name: str) -> None:
    made_up.write_table(
        Path(source_dir, f"{table}.parquet", f"{name}.parquet"), table, rows
    )


def remove_last_commit(output_dir: Path) -> None:
    """Simulate an interruption just before the last micro-batch commits, forcing a replay."""
    [commits_dir] = output_dir.glob("*_progress/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMS)
def test_result_is_independent_of_restarts_and_batching(
    spark, sources, odd_tables, tmp_path, job
):
    table, sql = STREAMS[job]
    rows = odd_tables[table]
    source_dir = sources(**{**odd_tables, table: rows[2::3]})
    assert_same_table(job(spark, source_dir, str(tmp_path)), run_sql(sql, source_dir))

    write_source_file(source_dir, table, rows[1::3], "second")
    write_source_file(source_dir, table, rows[0::3], "third")
    job(spark, source_dir, str(tmp_path), files_per_batch=1)
    remove_last_commit(tmp_path)
    assert_same_table(job(spark, source_dir, str(tmp_path)), run_sql(sql, source_dir))
    assert_same_table(job(spark, source_dir, str(tmp_path)), run_sql(sql, source_dir))


@pytest.mark.parametrize(
    "job", [tables.stream_cleaned_frames, leaderboards.stream_leaderboards]
)
def test_weekly_csv_files_can_be_streamed(spark, csv_dir, delivered_dir, job):
    _, sql = STREAMS[job]
    assert_same_table(
        job(spark, csv_dir, files_per_batch=6), run_sql(sql, delivered_dir)
    )


def test_restarted_stream_scores_with_original_model(
    spark, sources, odd_tables, tmp_path
):
    frames = odd_tables["tracking"]
    source_dir = sources(**{**odd_tables, "tracking": frames[::2]})
    train = load_expected_examples(source_dir).query("play_id % 5 != 0")
    tables.stream_tackle_scoring(spark, source_dir, str(tmp_path))

    write_source_file(source_dir, "tracking", frames[1::2], "late")
    remove_last_commit(tmp_path)
    rows = to_sorted_pandas(
        tables.stream_tackle_scoring(spark, source_dir, str(tmp_path))
    )
    expected = predict_logistic_probabilities(train, load_expected_examples(source_dir))
    np.testing.assert_allclose(rows.score, expected, atol=2e-3)
    assert (rows.prediction == (rows.score > 0.5)).all()


def test_streamed_scores_are_null_without_both_classes(spark, one_class_dir):
    rows = to_sorted_pandas(tables.stream_tackle_scoring(spark, one_class_dir))
    assert (
        len(rows) == len(load_expected_examples(one_class_dir))
        and rows.score.isna().all()
    )


def test_leaderboards_update_after_each_micro_batch(
    spark, sources, tmp_path, monkeypatch
):
    tackles = [made_up.make_tackle(player_id=1), made_up.make_tackle(player_id=2)]
    source_dir = sources(tracking=[made_up.make_frame(frame_id=1)], tackles=tackles)
    write_source_file(
        source_dir,
        "tracking",
        [made_up.make_frame(player_id=2, frame_id=n) for n in (1, 2)],
        "b",
    )
    write_source_file(
        source_dir, "tracking", [made_up.make_frame(frame_id=n) for n in (2, 3)], "c"
    )
    for age, name in enumerate(["c", "b", "part-0"]):
        os.utime(
            Path(source_dir, "tracking.parquet", f"{name}.parquet"),
            (0, time.time() - age),
        )
    original_publish = leaderboards.publish_boards
    snapshots = []

    def publish_and_capture(*args):
        original_publish(*args)
        leaderboards_df = spark.read.parquet(
            str(tmp_path / "live_leaderboards")
        ).orderBy("place")
        snapshots.append(
            leaderboards_df.select("player_id", "frames").dropna().collect()
        )

    monkeypatch.setattr(leaderboards, "publish_boards", publish_and_capture)
    leaderboards.stream_leaderboards(
        spark, source_dir, str(tmp_path), files_per_batch=1
    )
    assert snapshots == [[(1, 1)], [(2, 2), (1, 1)], [(1, 3), (2, 2)]]


def test_batch_and_stream_ingest_can_alternate_in_same_output_dir(
    spark, odd_dir, tmp_path
):
    expected = run_sql(deliveries_sql.TRACKING_RECORDS, odd_dir)
    for job in [deliveries.weekly_tracking_ingest, tables.stream_weekly_ingest] * 2:
        assert_same_table(job(spark, odd_dir, str(tmp_path)), expected)


def test_stream_between_weekly_loads_keeps_both_partitions_visible(
    spark, odd_dir, tmp_path
):
    storage.load_week(spark, odd_dir, 1, str(tmp_path))
    tables.stream_cleaned_frames(spark, odd_dir, str(tmp_path))
    expected = run_sql(
        f"FROM ({storage_sql.EXAMPLES_BY_WEEK}) WHERE week IN (1, 2)", odd_dir
    )
    assert_same_table(storage.load_week(spark, odd_dir, 2, str(tmp_path)), expected)


def test_batch_scoring_does_not_overwrite_streaming_model(spark, odd_dir, tmp_path):
    streamed = tables.stream_tackle_scoring(spark, odd_dir, str(tmp_path)).toArrow()
    model_files = set((tmp_path / "stream_model").rglob("*"))
    assert predictions.saved_model_scoring(
        spark, odd_dir, str(tmp_path)
    ).count() == len(streamed)
    assert model_files and set((tmp_path / "stream_model").rglob("*")) == model_files
    assert_same_table(
        tables.stream_tackle_scoring(spark, odd_dir, str(tmp_path)), streamed
    )
