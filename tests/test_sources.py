import pytest

from tacklewise.plans import cleaning, deliveries, leaderboards
from tacklewise.sources.schemas import COLUMNS, FIELDS
from tacklewise.sources.tables import SOURCE_TABLES, read_table, register_views
from tests import made_up
from tests.expected import assert_same_table, run_sql


@pytest.mark.parametrize("table", SOURCE_TABLES)
def test_csv_files_load_with_declared_schema(spark, csv_dir, delivered_dir, table):
    df = read_table(spark, csv_dir, table)
    assert dict(df.dtypes) == COLUMNS[table]
    assert_same_table(df, run_sql(f"FROM {table}", delivered_dir))


@pytest.mark.parametrize(
    "job", [leaderboards.tackle_leaderboards, cleaning.cleaned_frames_export]
)
def test_jobs_accept_csv_sources(spark, csv_dir, delivered_dir, job):
    assert_same_table(job(spark, csv_dir), job(spark, delivered_dir))


def test_csv_reader_handles_header_line_ending_and_quoting_variants(spark, tmp_path):
    header = (
        '\ufeff"gameId","playId","nflId",tackle,assist,forcedFumble,pff_missedTackle'
    )
    lines = [header, "1,2,3,1,0,NA,", '"4","5","6",0,0,0,"1"']
    (tmp_path / "tackles.csv").write_bytes("\r\n".join(lines).encode())
    rows = read_table(spark, str(tmp_path), "tackles").collect()
    assert sorted(rows) == [(1, 2, 3, 1, 0, None, None), (4, 5, 6, 0, 0, 0, 1)]


@pytest.mark.parametrize("description", ["one, line", "two,\nlines"])
def test_malformed_plays_are_skipped_regardless_of_column_pruning(
    spark, tmp_path, description
):
    valid, too_long, too_short = (
        made_up.to_csv_line(
            "plays", made_up.make_play(1, play_id, play_description=description)
        )
        for play_id in (1, 2, 3)
    )
    # Synthetic malformed records: one with an extra field and one with a missing field.
    lines = [
        ",".join(FIELDS["plays"]),
        f"{too_long},0",
        valid,
        too_short.rpartition(",")[0],
    ]
    (tmp_path / "plays.csv").write_text("\n".join(lines))
    plays = read_table(spark, str(tmp_path), "plays")
    assert [(row.play_id, row.play_description) for row in plays.collect()] == [
        (1, description)
    ]
    assert plays.select("play_id").collect() == [(1,)]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name, count in {"a.csv": 900, "b.csv": 3, "c.csv": 410}.items():
        (tmp_path / name).write_text("".join(f"{i}\n" for i in range(1, count + 1)))
    lines = read_table(spark, str(tmp_path), "csv_lines")
    assert lines.count() == 1313
    assert lines.filter("line_no <> line_text").isEmpty()
    assert [row.line_no for row in lines.filter("line_text = '777'").collect()] == [777]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    (tmp_path / "old_plays.csv").write_text("unrelated")
    with pytest.raises(FileNotFoundError, match="plays"):
        read_table(spark, str(tmp_path), "plays")


def test_sources_can_be_queried_with_sql(spark, odd_dir, odd_tables):
    register_views(spark, odd_dir)
    assert spark.sql("SELECT * FROM tackles").count() == len(odd_tables["tackles"])


def test_every_non_header_tracking_line_is_ingested_or_quarantined(
    spark, odd_dir, tmp_path
):
    records = deliveries.weekly_tracking_ingest(spark, odd_dir, str(tmp_path))
    lines = read_table(spark, odd_dir, "csv_lines").filter(
        "file_name RLIKE '/tracking_week_[0-9]{1,2}[.]csv$' AND line_text NOT LIKE 'game_id,%'"
    )
    skipped = lines.join(records, ["file_name", "line_no"], "left_anti")
    assert not skipped.isEmpty()
    quarantine = spark.read.parquet(str(tmp_path / "weekly" / "table=quarantine"))
    assert_same_table(quarantine.select(*skipped.columns), skipped)


def test_csv_quoting_round_trips_arbitrary_text(spark, sources):
    texts = made_up.generate_adversarial_csv_strings(3000, line_breaks=False)
    plays = [
        made_up.make_play(play_description=text, foul_name_2=text) for text in texts
    ]
    lines = [
        {
            "file_name": "a/plays.csv",
            "line_no": i,
            "line_text": made_up.to_csv_line("plays", play),
        }
        for i, play in enumerate(plays)
    ]
    ingested_df = deliveries.plays_file_ingest(spark, sources(csv_lines=lines))
    rows = ingested_df.orderBy("line_no").collect()
    expected = [None if text in ("", "NA") else text for text in texts]
    assert (
        [row.play_description for row in rows]
        == [row.foul_name_2 for row in rows]
        == expected
    )
