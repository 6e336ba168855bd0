"""Map CSV fields to schema columns using each file's header."""

import csv
import re
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tacklewise.session import read_file_head
from tacklewise.sources.schemas import FIELDS

# Column names used in the NFL's original files, including their misspelling.
COLUMN_ALIASES = {
    "player_id": "nflId",
    "frame_time": "time",
    "roster_position": "position",
    "missed_tackle": "pff_missedTackle",
    "visitor_team_win_probability_added": "visitorTeamWinProbilityAdded",
    "foul_player_id_1": "foulNFLId1",
    "foul_player_id_2": "foulNFLId2",
}

# Bytes to scan for the first valid record: a small read first, then a larger one as a fallback.
PEEK_BYTES = (2**13, 2**22)


class UnfitFileError(ValueError):
    """Raised when a CSV file cannot be read as the expected table."""


@dataclass(frozen=True)
class HeaderLayout:
    """A ``header`` line, its field count, and the position of each schema column."""

    header: str
    width: int
    positions: tuple[int, ...]

    @property
    def is_as_declared(self) -> bool:
        return self.positions == tuple(range(self.width))


def read_layout(spark: SparkSession, table: str, path: str) -> HeaderLayout:
    """Read a file's header layout, matching columns regardless of order, case and underscores.

    Unknown columns are ignored. Raises ``UnfitFileError`` if a schema column is missing or
    duplicated, or if lines follow the header but no valid record is found among them.
    """
    for num_bytes in PEEK_BYTES:
        file_head = read_file_head(spark, path, num_bytes)
        header, *lines = re.split(
            r"\r?\n", file_head.decode("utf-8-sig", errors="replace")
        )
        layout = _parse_header_layout(header, table, path)
        reached_eof = len(file_head) < num_bytes
        if (
            _contains_record(lines, layout)
            or reached_eof
            and not "".join(lines).strip()
        ):
            return layout
    raise UnfitFileError(f"{path} has lines after its header but no record of {table}.")


def _parse_header_layout(header: str, table: str, path: str) -> HeaderLayout:
    header_names = [
        _normalise_column_name(name) for row in _rows([header]) for name in row
    ]
    positions = []
    for column in FIELDS[table]:
        candidates = [
            _normalise_column_name(column),
            _normalise_column_name(COLUMN_ALIASES.get(column, column)),
        ]
        name = next(
            (candidate for candidate in candidates if candidate in header_names), None
        )
        if header_names.count(name) != 1:
            problem = "repeats" if name else "lacks"
            raise UnfitFileError(
                f"The header of {path} {problem} the {table} column {column}."
            )
        positions.append(header_names.index(name))
    return HeaderLayout(header, len(header_names), tuple(positions))


def _contains_record(lines: list[str], layout: HeaderLayout) -> bool:
    def is_record(row: list[str]) -> bool:
        return (
            len(row) == layout.width
            and row[layout.positions[0]].strip(" +-").isdecimal()
        )

    line_groupings = ([line] for line in lines), [lines]
    return any(
        is_record(row)
        for chunks in line_groupings
        for chunk in chunks
        for row in _rows(chunk)
    )


def _rows(lines: list[str]):
    with suppress(csv.Error):
        yield from csv.reader(lines)


def _normalise_column_name(name: str) -> str:
    return name.strip().replace("_", "").lower()
