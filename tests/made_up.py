"""Synthetic source tables for tests, including malformed records and edge-case values."""

import csv
import io
import math
import random
import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tacklewise.sources.schemas import COLUMNS, FIELDS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -0.25]
EDGE_CASE_NUMERIC_STRINGS = [
    None,
    "",
    "NA",
    "NaN",
    "err",
    "Infinity",
    "1d",
    "0x1p3",
    "1e999",
    "7\t",
    "١٢",
]
EDGE_CASE_NUMERIC_STRINGS += [" 12.5 ", "+3", "-4.", ".5", "1E1", "6.0"]
EDGE_CASE_STRINGS = [
    None,
    "",
    "NA",
    " padded ",
    'a "b", c',
    "back\\slash\\",
    "Øé – 日本",
    "#tag",
    '"',
    ",",
]
EDGE_CASE_CLOCKS = [
    None,
    "",
    "7.41",
    "12:08:00",
    "7:",
    ":30",
    " 7:05",
    "12345:1",
    "99:99",
    "1:2:x",
]
EDGE_CASE_HEIGHTS = [
    None,
    "",
    "NA",
    "74",
    "6-",
    "6-2-1",
    " 6-2",
    "6-2\n",
    "06-11",
    "6'2\"",
]
EDGE_CASE_DATES = [
    None,
    "NA",
    "03/04/1990",
    "1990-02-30",
    "1992-02-29",
    "1990-2-3",
    "1990-02-03 ",
]
EDGE_CASE_FILE_NAMES = [
    "late.csv",
    "tracking_week_10.csv",
    "a/tracking_week_03.csv",
    "tracking_week_123.csv",
]


def generate_adversarial_csv_strings(
    count: int, line_breaks: bool, seed: int = 3
) -> list[str]:
    """Generate random strings from tokens that a CSV reader or writer might treat specially."""
    tokens = [
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "\0",
        "#",
        "a",
        "NA",
        "\ufeff",
        "\uffff",
        "\u2028",
        "😀",
    ]
    tokens += ["\n", "\r", "\r\n"] if line_breaks else []
    rng = random.Random(seed)
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(count)]
    return [*texts, '"long", ' * 20_000]


def make_frame(game_id=1, play_id=1, player_id=1, frame_id=1, **overrides) -> dict:
    """Build a tracking row with all features populated, then apply ``overrides``."""
    defaults = {
        "club": "AAA",
        "play_direction": "left",
        "dis": 0.4,
        "o": "90",
        "dir": "180",
    }
    ids = {
        "game_id": game_id,
        "play_id": play_id,
        "player_id": player_id,
        "frame_id": frame_id,
    }
    return {**ids, **defaults, "file_name": "tracking_week_1.csv", **overrides}


def make_play(game_id=1, play_id=1, **overrides) -> dict:
    """Build a non-nullified play row with all features populated, then apply ``overrides``."""
    defaults = {
        "quarter": 1,
        "down": 2,
        "yards_to_go": 10,
        "yardline_number": 25,
        "game_clock": "15:00",
        "pre_snap_home_score": 0,
        "pre_snap_visitor_score": 7,
        "pass_length": "5",
        "play_nullified_by_penalty": "N",
        "absolute_yardline_number": 35,
        "defenders_in_the_box": "6",
        "pre_snap_home_team_win_probability": 0.3,
        "pre_snap_visitor_team_win_probability": 0.7,
    }
    return {"game_id": game_id, "play_id": play_id, **defaults, **overrides}


def make_tackle(game_id=1, play_id=1, player_id=1, made=True, **overrides) -> dict:
    """Build a row for a made or missed tackle."""
    flags = {
        "tackle": int(made),
        "assist": 0,
        "forced_fumble": 0,
        "missed_tackle": int(not made),
    }
    return {
        "game_id": game_id,
        "play_id": play_id,
        "player_id": player_id,
        **flags,
        **overrides,
    }


def generate_season(
    seed: int = 1, num_games: int = 9, plays_per_game: int = 14, dirt: float = 0.06
) -> dict:
    """Generate the five source tables, replacing values with edge cases at the rate ``dirt``.

    Slower defenders are more likely to make the tackle. A nonzero ``dirt`` also produces
    duplicate rows and unmatched keys on both sides of each join.
    """
    rng = random.Random(seed)

    def maybe_corrupt(value, replacements=(None,)):
        return rng.choice(replacements) if rng.random() < dirt else value

    def add_row(table: str, row: dict, allow_duplicates: bool = False) -> None:
        tables[table] += [row] * maybe_corrupt(
            1, (0, 2, 3) if allow_duplicates else (0,)
        )

    def add_frames(
        game_id: int, play_id: int, player_id: int | None, mean_speed: float
    ) -> None:
        club = rng.choice(["AAA", "BBB", "CCC", "DDD"]) if player_id else "football"
        for frame_id in range(1, maybe_corrupt(rng.randint(2, 5), (0,)) + 1):
            row = make_frame(
                game_id,
                play_id,
                player_id,
                frame_id,
                display_name=maybe_corrupt(f"Player {player_id}", EDGE_CASE_STRINGS),
                frame_time=maybe_corrupt(
                    datetime(2022, 9, 8) + timedelta(game_id, frame_id / 10)
                ),
                club=maybe_corrupt(club, (None, club.lower(), f"{club} ")),
                play_direction=maybe_corrupt(
                    rng.choice(["left", "right"]), (None, "Left")
                ),
                x=maybe_corrupt(rng.randint(0, 12000) / 100, EDGE_CASE_DOUBLES),
                dis=maybe_corrupt(
                    abs(int(rng.gauss(mean_speed, 15))) / 100, EDGE_CASE_DOUBLES
                ),
                o=maybe_corrupt(
                    f"{rng.uniform(0, 360):.2f}", EDGE_CASE_NUMERIC_STRINGS
                ),
                dir=maybe_corrupt(
                    f"{rng.uniform(0, 360):.2f}", EDGE_CASE_NUMERIC_STRINGS
                ),
                file_name=maybe_corrupt(
                    f"tracking_week_{game_id % 9 + 1}.csv", EDGE_CASE_FILE_NAMES
                ),
            )
            add_row("tracking", row, allow_duplicates=True)

    def add_play(game_id: int, play_id: int) -> None:
        home_win_probability = rng.random()
        pass_length = rng.randint(-5, 30)
        row = make_play(
            game_id,
            play_id,
            play_description=rng.choice(
                [*EDGE_CASE_STRINGS, "two\nlines", "long, " * 2000]
            ),
            quarter=maybe_corrupt(rng.randint(1, 5)),
            down=rng.randint(1, 4),
            yards_to_go=maybe_corrupt(rng.randint(1, 20)),
            yardline_number=rng.randint(1, 50),
            game_clock=rng.choice([*EDGE_CASE_CLOCKS, *["15:00", "07:05", "7:05"] * 8]),
            pre_snap_home_score=rng.randint(0, 35),
            pre_snap_visitor_score=rng.randint(0, 35),
            pass_result=rng.choice([None, "C", ""]),
            pass_length=maybe_corrupt(str(pass_length), EDGE_CASE_NUMERIC_STRINGS),
            play_nullified_by_penalty=maybe_corrupt(
                maybe_corrupt("N", ("Y",)), (None, "y", "")
            ),
            absolute_yardline_number=rng.randint(11, 109),
            defenders_in_the_box=maybe_corrupt(
                str(rng.randint(4, 8)), EDGE_CASE_NUMERIC_STRINGS
            ),
            pass_probability=maybe_corrupt(rng.randint(1, 20) / 20, EDGE_CASE_DOUBLES),
            pre_snap_home_team_win_probability=maybe_corrupt(
                home_win_probability, EDGE_CASE_DOUBLES
            ),
            pre_snap_visitor_team_win_probability=1 - home_win_probability,
        )
        add_row("plays", row)
        non_tackler_id, *defender_ids = rng.sample(range(1, 25), 3)
        add_frames(game_id, play_id, None, 50)
        add_frames(game_id, play_id, non_tackler_id, 50)
        for player_id in defender_ids:
            made = rng.gauss(pass_length, 4) < 19
            row = make_tackle(
                game_id, play_id, player_id, made, forced_fumble=int(rng.random() < 0.1)
            )
            for flag in ("tackle", "missed_tackle"):
                row[flag] = maybe_corrupt(maybe_corrupt(row[flag]), (0, 1, 2))
            add_row(
                "tackles", {**row, "assist": maybe_corrupt(0)}, allow_duplicates=True
            )
            add_frames(game_id, play_id, player_id, 35 if made else 60)

    tables = {name: [] for name in FIELDS}
    for player_id in range(3, 40):
        row = {
            "player_id": player_id,
            "height": (
                EDGE_CASE_HEIGHTS[player_id // 2 % 10] if player_id % 2 else "6-4"
            ),
            "weight": rng.choice([None, 0, *range(190, 200)]),
            "birth_date": (
                EDGE_CASE_DATES[player_id // 3 % 7]
                if player_id % 3 == 0
                else "1995-07-01"
            ),
            "roster_position": rng.choice(["CB", "DE", None]),
            "display_name": maybe_corrupt(
                f"Player {player_id % 20}", EDGE_CASE_STRINGS
            ),
        }
        add_row("players", row)
    for game_id in range(1, num_games + 1):
        if game_id != 2:
            week = {3: None, 4: 1, 5: 9}.get(game_id, game_id % 9 + 1)
            tables["games"].append({"game_id": game_id, "season": 2022, "week": week})
        for play_id in range(1, plays_per_game + 1):
            add_play(game_id, play_id)
    tables["games"].append({"game_id": 999, "season": 2022, "week": 1})
    tables["plays"].append(make_play(998, 1))
    tables["tackles"].append(make_tackle(997, 1, 77))
    return tables


def to_csv_line(table: str, row: dict) -> str:
    """Serialize a row in the source CSV format."""

    def format_value(value) -> str:
        if isinstance(value, datetime):
            return value.strftime("%Y-%m-%d %H:%M:%S.%f")
        return "NA" if value is None else "NaN" if value != value else str(value)

    buffer = io.StringIO()
    csv.writer(buffer).writerow(format_value(row.get(name)) for name in FIELDS[table])
    return buffer.getvalue().removesuffix("\r\n")


def to_csv_files(tables: dict) -> dict[str, list[str]]:
    """Serialize the tables to CSV, mapping each file name to its header and records."""
    files = {}
    for table, fields in FIELDS.items():
        for row in tables[table]:
            lines = files.setdefault(
                row.get("file_name", f"{table}.csv"), [",".join(fields)]
            )
            lines.append(to_csv_line(table, row))
    return files


def normalize_for_csv(tables: dict) -> dict:
    """Normalize the tables so they survive a CSV round trip.

    Keep only tracking rows from weekly files, and convert missing and non-finite values to None.
    """

    def normalize_missing(value):
        is_missing = (
            value in ("", "NA") or isinstance(value, float) and not math.isfinite(value)
        )
        return None if is_missing else value

    frames = [
        {**row, "file_name": Path(row["file_name"]).name} for row in tables["tracking"]
    ]
    weekly_frames = [
        row
        for row in frames
        if re.fullmatch(r"tracking_week_\d\d?\.csv", row["file_name"])
    ]
    return {
        table: [
            {name: normalize_missing(value) for name, value in row.items()}
            for row in rows
        ]
        for table, rows in {
            **tables,
            "tracking": weekly_frames,
            "csv_lines": [],
        }.items()
    }


def make_corrupted_csv_lines(tables: dict, seed: int = 2) -> list[dict]:
    """Build ``csv_lines`` rows from the tables, injecting malformed and duplicate records."""
    rng = random.Random(seed)
    rows = []
    for name, (header, *records) in to_csv_files(tables).items():
        lines = [header]
        for record in records:
            record = record.replace("\n", " ")
            first, _, rest = record.split(",", 2)
            corruptions = [
                header,
                "",
                "  ",
                first,
                f"{record},0",
                f"#{record}",
                f"NA,1,{rest}",
            ]
            corruptions += [
                f"{first},??,{rest}",
                f"{first},1.5,{rest}",
                f'"{first}","1",{rest}',
            ]
            lines.append(rng.choice(corruptions) if rng.random() < 0.1 else record)
        lines_by_file = {
            f"one/{name}": lines,
            f"two/{name}": lines[:6],
            f"one/old_{name}": lines[:3],
        }
        rows += [
            {"file_name": file_name, "line_no": line_no, "line_text": line}
            for file_name, file_lines in lines_by_file.items()
            for line_no, line in enumerate(file_lines, start=1)
        ]
    rng.shuffle(rows)
    return rows


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in COLUMNS[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_sources(source_dir: Path, tables: dict, parts: int = 1) -> str:
    """Write each table as a Parquet directory of ``parts`` files. Omitted tables are written empty."""
    for table in COLUMNS:
        for part in range(parts):
            rows = tables.get(table, [])[part::parts]
            write_table(
                source_dir / f"{table}.parquet" / f"part-{part}.parquet", table, rows
            )
    return str(source_dir)


def write_csv_sources(source_dir: Path, tables: dict) -> str:
    """Write the tables as CSV files with headers."""
    for name, lines in to_csv_files(tables).items():
        (source_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (source_dir / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(source_dir)
