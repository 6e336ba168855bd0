"""Column names, types and keys of the source tables. Column order matches the source files."""

from collections.abc import Mapping

TRACKING_FIELDS = {
    "game_id": "bigint",
    "play_id": "bigint",
    "player_id": "bigint",
    "display_name": "string",
    "frame_id": "bigint",
    "frame_time": "timestamp_ntz",
    "jersey_number": "int",
    "club": "string",
    "play_direction": "string",
    "x": "double",
    "y": "double",
    "s": "double",
    "a": "double",
    "dis": "double",
    "o": "string",
    "dir": "string",
    "event": "string",
}

GAME_FIELDS = {
    "game_id": "bigint",
    "season": "int",
    "week": "int",
    "game_date": "string",
    "game_time_eastern": "string",
    "home_team_abbr": "string",
    "visitor_team_abbr": "string",
    "home_final_score": "int",
    "visitor_final_score": "int",
}

PLAY_FIELDS = {
    "game_id": "bigint",
    "play_id": "bigint",
    "ball_carrier_id": "bigint",
    "ball_carrier_display_name": "string",
    "play_description": "string",
    "quarter": "int",
    "down": "int",
    "yards_to_go": "int",
    "possession_team": "string",
    "defensive_team": "string",
    "yardline_side": "string",
    "yardline_number": "int",
    "game_clock": "string",
    "pre_snap_home_score": "int",
    "pre_snap_visitor_score": "int",
    "pass_result": "string",
    "pass_length": "string",
    "penalty_yards": "int",
    "pre_penalty_play_result": "int",
    "play_result": "int",
    "play_nullified_by_penalty": "string",
    "absolute_yardline_number": "int",
    "offense_formation": "string",
    "defenders_in_the_box": "string",
    "pass_probability": "double",
    "pre_snap_home_team_win_probability": "double",
    "pre_snap_visitor_team_win_probability": "double",
    "home_team_win_probability_added": "double",
    "visitor_team_win_probability_added": "double",
    "expected_points": "double",
    "expected_points_added": "double",
    "foul_name_1": "string",
    "foul_name_2": "string",
    "foul_player_id_1": "bigint",
    "foul_player_id_2": "bigint",
}

PLAYER_FIELDS = {
    "player_id": "bigint",
    "height": "string",
    "weight": "int",
    "birth_date": "string",
    "college_name": "string",
    "roster_position": "string",
    "display_name": "string",
}

TACKLE_FIELDS = {
    "game_id": "bigint",
    "play_id": "bigint",
    "player_id": "bigint",
    "tackle": "int",
    "assist": "int",
    "forced_fumble": "int",
    "missed_tackle": "int",
}

CSV_LINE_FIELDS = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

# The fields of each table's CSV files.
FIELDS = {
    "tracking": TRACKING_FIELDS,
    "games": GAME_FIELDS,
    "plays": PLAY_FIELDS,
    "players": PLAYER_FIELDS,
    "tackles": TACKLE_FIELDS,
}

# The columns of each table. Tracking rows also include the name of their weekly source file.
COLUMNS = {
    **FIELDS,
    "tracking": {**TRACKING_FIELDS, "file_name": "string"},
    "csv_lines": CSV_LINE_FIELDS,
}

# Numeric columns stored as strings, with markers such as 'NA' for missing values.
NUMERIC_STRING_COLUMNS = ("o", "dir", "pass_length", "defenders_in_the_box")

PLAY_KEY = ["game_id", "play_id"]
ATTEMPT_KEY = [*PLAY_KEY, "player_id"]
FRAME_KEY = [*ATTEMPT_KEY, "frame_id"]
KEYS = {
    "tracking": FRAME_KEY,
    "games": ["game_id"],
    "plays": PLAY_KEY,
    "players": ["player_id"],
    "tackles": ATTEMPT_KEY,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {type_name}" for name, type_name in columns.items())


def with_numeric_types(columns: Mapping[str, str]) -> dict[str, str]:
    """Return the schema with numeric string columns declared as doubles."""
    return {
        name: "double" if name in NUMERIC_STRING_COLUMNS else type_name
        for name, type_name in columns.items()
    }
