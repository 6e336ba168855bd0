import pandas as pd
import pytest

from tacklewise import cli
from tests.expected import load_expected_examples


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert {"tackle_study_end_to_end", "load_week", "compare_saved_sets"} <= set(
        cli.discover_jobs()
    )
    assert all(name in help_text for name in cli.discover_jobs())
    assert "predict_tackles" not in help_text


def test_result_is_printed_or_saved(spark, odd_dir, tmp_path, capsys):
    args = ["tackle_leaderboards", "--source-dir", odd_dir]
    assert cli.main(args) == 0
    assert capsys.readouterr().out.count("team_made") == 3
    assert (
        cli.main([*args, "--places=2", "--result-dir", str(tmp_path / "boards")]) == 0
    )
    assert len(pd.read_parquet(tmp_path / "boards")) == 8


def test_load_week_loads_only_requested_weeks(spark, odd_dir, tmp_path):
    dir_args = [f"--source-dir={odd_dir}", f"--output-dir={tmp_path}"]
    for week in ("4", "none"):
        cli.main(["load_week", *dir_args, "--week", week])
    weeks = load_expected_examples(odd_dir).week
    saved_df = spark.read.parquet(str(tmp_path / "examples"))
    assert saved_df.count() == ((weeks == 4) | weeks.isna()).sum()


def test_export_job_requires_output_dir(odd_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["cleaned_frames_export", "--source-dir", odd_dir])
    assert "--output-dir" in capsys.readouterr().err


def test_study_exits_with_error_message_on_empty_input(
    spark, empty_dir, tmp_path, capsys
):
    args = [
        "study_data_preparation",
        f"--source-dir={empty_dir}",
        f"--output-dir={tmp_path}",
    ]
    assert cli.main(args) == 1
    assert "No example is left" in capsys.readouterr().err
