"""CSV ingestion tests on synthetic files: alternate layouts, malformed records and manifests."""

import gzip
import re

import pytest

from tacklewise.plans import deliveries, leaderboards, named_files, storage
from tacklewise.sources.csv_files import NamedFile, read_named_files
from tacklewise.sources.csv_headers import UnfitFileError
from tacklewise.sources.schemas import FIELDS
from tacklewise.sources.tables import read_delivered_records, read_rejects, read_table
from tacklewise.streaming.tables import stream_cleaned_frames
from tests import made_up
from tests.expected import assert_same_table

TACKLES_HEADER = ",".join(FIELDS["tackles"])


def write(path, lines: list[str], line_end: str = "\n") -> str:
    content = line_end.join(lines).encode()
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def csv_lines_with_header(table: str, *rows: dict) -> list[str]:
    return [",".join(FIELDS[table]), *[made_up.to_csv_line(table, row) for row in rows]]


def make_play_csv_line(play_id: int, description: str) -> str:
    return made_up.to_csv_line(
        "plays", made_up.make_play(1, play_id, play_description=description)
    )


@pytest.fixture
def small_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "250",
            "spark.sql.files.openCostInBytes": "1",
        }
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_lines_do_not_drop_valid_records(
    spark, tmp_path, small_splits, line_end
):
    descriptions = [
        "a, b",
        "two,\nlines",
        "gain of\n5, tackled",
        'says "go"\r\n\r\n"now"',
        "run",
        "end\n",
    ]
    truncated = make_play_csv_line(90, "cut, in its quotes").partition(" its")[0]
    commented, stray_quote = f"#{truncated}", make_play_csv_line(6, "6 ft 4").replace(
        "6 ft 4", '6 ft 4"'
    )
    lines = [make_play_csv_line(*args) for args in enumerate(descriptions)]
    mixed = [
        truncated,
        lines[0],
        commented,
        truncated,
        lines[1],
        lines[2],
        truncated,
        stray_quote,
        *lines[3:],
        truncated,
    ]
    write(tmp_path / "plays.csv", [*csv_lines_with_header("plays"), *mixed], line_end)

    plays_df = read_table(spark, str(tmp_path), "plays").select(
        "play_id", "play_description"
    )
    assert sorted(plays_df.collect()) == list(enumerate([*descriptions, '6 ft 4"']))
    rejects_df = (
        read_rejects(spark, str(tmp_path), "plays").groupBy("line_text").count()
    )
    assert dict(rejects_df.collect()) == {truncated: 4, commented: 1}


def test_adversarial_multiline_strings_round_trip(spark, tmp_path):
    texts = made_up.generate_adversarial_csv_strings(2000, line_breaks=True)
    rows = [
        {"player_id": n, "height": text, "display_name": text}
        for n, text in enumerate(texts)
    ]
    write(tmp_path / "players.csv", csv_lines_with_header("players", *rows))
    players = read_table(spark, str(tmp_path), "players").orderBy("player_id").collect()
    expected = [None if text in ("", "NA") else text for text in texts]
    assert (
        [row.height for row in players]
        == [row.display_name for row in players]
        == expected
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write(tmp_path / "tackles.csv", [TACKLES_HEADER, "1,1,1,0,0,0,1"])
    reordered_header = (
        "GAMEID,playId,player_id,missed_tackle,assist,forced_fumble,tackle"
    )
    write(tmp_path / "late week" / "tackles.csv", [reordered_header, "1,1,2,1,0,0,0"])
    write(tmp_path / "plays.csv", csv_lines_with_header("plays", made_up.make_play()))
    tracking_lines = [
        csv_lines_with_header("tracking", made_up.make_frame(player_id=n))
        for n in (1, 2)
    ]
    write(
        tmp_path / "tracking_week_2.csv",
        [f"extra,{line}" for line in tracking_lines[0]],
    )
    write(tmp_path / "tracking_week_3.csv.gz", tracking_lines[1])

    source_dir = str(tmp_path)
    ingested_df = deliveries.weekly_tracking_ingest(spark, source_dir).select(
        "player_id", "week", "line_no"
    )
    assert sorted(ingested_df.collect()) == [(1, 2, 2), (2, 3, 2)]
    loaded_df = storage.incremental_week_load(spark, source_dir).select(
        "player_id", "week", "class"
    )
    assert sorted(loaded_df.collect()) == [(1, 2, 0), (2, 3, 0)]
    streamed_df = stream_cleaned_frames(spark, source_dir).select("player_id", "class")
    assert sorted(streamed_df.collect()) == [(1, 0), (2, 0)]


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        (
            [TACKLES_HEADER.replace("assist", "help"), "1,1,1,1,0,0,0"],
            "lacks the tackles column",
        ),
        ([f"{TACKLES_HEADER},Tackle", "1,1,1,1,0,0,0,0"], "repeats the tackles column"),
        (["1,1,1,1,0,0,0"], "lacks the tackles column game_id"),
        ([TACKLES_HEADER, "1;1;1;1;0;0;0"], "no record"),
    ],
)
def test_invalid_file_raises_error_with_file_name(spark, tmp_path, lines, complaint):
    write(tmp_path / "tackles.csv", [TACKLES_HEADER])
    assert read_table(spark, str(tmp_path), "tackles").isEmpty()
    write(tmp_path / "second" / "tackles.csv", lines)
    with pytest.raises(UnfitFileError, match=f"second/tackles.csv .*{complaint}"):
        read_table(spark, str(tmp_path), "tackles")


def test_line_numbering_does_not_shuffle_raw_text(spark, csv_dir, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    records_df = read_delivered_records(spark, csv_dir, "tackles", numbered=True)
    assert [path.rpartition("/")[2] for path in records_df.inputFiles()] == [
        "tackles.csv"
    ]
    records_df.explain("formatted")
    shuffle_inputs = re.findall(r"Exchange\nInput.*", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        re.search("line_text|value|fields", columns) for columns in shuffle_inputs
    )


def test_leaderboards_from_csv_match_leaderboards_from_tables(
    spark, csv_dir, delivered_dir
):
    leaderboards_df = leaderboards.leaderboards_from_csv(spark, csv_dir)
    assert_same_table(
        leaderboards_df, leaderboards.tackle_leaderboards(spark, delivered_dir)
    )


def test_manifest_files_are_loaded_regardless_of_name(spark, tmp_path):
    frames = [
        made_up.make_frame(o="10", event="two\nlines"),
        made_up.make_frame(o="err"),
        made_up.make_frame(),
    ]
    header = "displayName,position,collegeName,birthDate,weight,height,nflId"
    manifest = [
        "path,table,week",
        write(tmp_path / "a[1].txt", csv_lines_with_header("tracking", *frames))
        + ",tracking,4",
        write(tmp_path / "b.gz", csv_lines_with_header("tracking", frames[2]))
        + ",tracking,",
        write(tmp_path / "c", [header, '"Ann\nB, Jr",CB,NA,NA,200,6-1,7'])
        + ",players,",
    ]
    stats_df = named_files.load_listed_files(
        spark, write(tmp_path / "list", manifest), str(tmp_path)
    )
    assert {row[:3]: row[3:] for row in stats_df.collect()}.items() >= {
        ("tracking", 4, "o"): (3, 1, 50.0),
        ("tracking", 4, "event"): (3, 2, 9.0),
        ("tracking", None, "frame_time"): (1, 1, None),
        ("players", None, "display_name"): (1, 0, 9.0),
        ("players", None, "player_id"): (1, 0, 7.0),
    }.items()
    assert stats_df.count() == 2 * 17 + 7
    assert spark.read.parquet(str(tmp_path / "loaded" / "games")).isEmpty()


def test_additional_manifest_weeks_add_no_scan_or_shuffle(spark, tmp_path, capsys):
    lines = csv_lines_with_header("tracking", made_up.make_frame())
    files = [
        NamedFile(write(tmp_path / f"part{n}", lines), "tracking", n) for n in range(5)
    ]

    def get_scans_and_exchanges(manifest: list[NamedFile]) -> list[str]:
        read_named_files(spark, manifest)["tracking"].explain()
        return re.findall("FileScan|Exchange", capsys.readouterr().out)

    assert get_scans_and_exchanges(files) == get_scans_and_exchanges(files[:1]) != []


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_files_without_unclosed_quotes_are_scanned_once(
    spark, tmp_path, capsys, line_end
):
    frames = [
        made_up.make_frame(event=event) for event in ('a, "b"', 'a, "b"', None, "end")
    ]
    path = write(
        tmp_path / "a",
        [*csv_lines_with_header("tracking", *frames), "", "1,cut"],
        line_end,
    )
    tracking_df = read_named_files(spark, [NamedFile(path, "tracking", 1)])["tracking"]
    tracking_df.explain()
    assert re.findall("FileScan|Exchange", capsys.readouterr().out) == ["FileScan"]
    assert dict(tracking_df.groupBy("event").count().collect()) == {
        'a, "b"': 2,
        None: 1,
        "end": 1,
    }


def test_each_file_is_loaded_once_per_manifest_week(spark, tmp_path, small_splits):
    def write_frames(name: str, *rows: dict) -> str:
        return write(
            tmp_path / name, [*csv_lines_with_header("tracking", *rows), "", "1,cut"]
        )

    subdir, multiline_frame = "late 100% [é]#?", made_up.make_frame(
        player_id=3, event="two\nlines"
    )
    manifest = [
        (write_frames("a", made_up.make_frame(player_id=1)), 1),
        (write_frames("a.gz", made_up.make_frame(player_id=2)), 2),
        (write_frames(f"{subdir}/b", multiline_frame, multiline_frame), 3),
        (write_frames(f"{subdir}/_held/c", made_up.make_frame(player_id=None)), 4),
        (write_frames("only_a_gap", made_up.make_frame(player_id=5, event="NA")), None),
        (write(tmp_path / "only_a_header", csv_lines_with_header("tracking")), 6),
        (str(tmp_path / subdir), 7),
        (str(tmp_path / "a"), 1),
        (f"file://{tmp_path}/a", None),
    ]
    tracking_df = read_named_files(
        spark, [NamedFile(p, "tracking", w) for p, w in manifest]
    )["tracking"]
    counts_df = tracking_df.groupBy("week", "player_id", "event").count()
    assert {row[:3]: row[3] for row in counts_df.collect()} == {
        (1, 1, None): 1,
        (None, 1, None): 1,
        (2, 2, None): 1,
        (3, 3, "two\nlines"): 2,
        (7, 3, "two\nlines"): 2,
        (4, None, None): 1,
        (None, 5, None): 1,
    }


def test_manifest_week_does_not_overwrite_game_week(spark, tmp_path):
    path = write(
        tmp_path / "a", csv_lines_with_header("games", {"game_id": 1, "week": 8})
    )
    games_df = read_named_files(spark, [NamedFile(path, "games", 2)])["games"]
    assert games_df.columns == list(FIELDS["games"])
    assert games_df.select("game_id", "week").collect() == [(1, 8)]


def test_missing_or_empty_named_file_raises_error_with_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_named_files(spark, [NamedFile(str(tmp_path / "absent.csv"), "games")])
    with pytest.raises(UnfitFileError, match="nothing.csv"):
        read_named_files(
            spark, [NamedFile(write(tmp_path / "nothing.csv", []), "games")]
        )
