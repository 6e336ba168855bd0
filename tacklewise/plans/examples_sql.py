"""DuckDB SQL fragments for the data model, shared by the other ``*_sql`` modules.

The columns are spelled out here, so that a slip in the jobs' own lists shows as a difference.
"""

FEATURES = """
    play_direction dis o dir quarter down yards_to_go yardline_number pre_snap_home_score
    pre_snap_visitor_score pass_length absolute_yardline_number defenders_in_the_box
    pre_snap_home_team_win_probability pre_snap_visitor_team_win_probability assist forced_fumble
""".split()
NUMERIC_STRING_COLUMNS = ("o", "dir", "pass_length", "defenders_in_the_box")

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def parse_number(column: str) -> str:
    value = finite_or_null(f"TRY_CAST({column} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({column}::VARCHAR, ' *{DECIMAL_PATTERN} *') THEN {value} END"


def valid_or_null(column: str, type_name: str) -> str:
    if column in NUMERIC_STRING_COLUMNS:
        return parse_number(column)
    return finite_or_null(column) if type_name == "double" else column


ID_COLUMNS = "game_id, play_id, player_id, frame_id"
WEEK_EXPR = (
    r"TRY_CAST(regexp_extract(file_name, 'week_([0-9]{1,2})\.csv$', 1) AS INTEGER)"
)
CLASS_EXPR = "CASE WHEN tackle = 1 THEN 1 WHEN missed_tackle = 1 THEN 0 END"

FEATURE_NAMES = str(FEATURES)
FEATURE_VALUES = f"[{', '.join(f'{name}::DOUBLE' for name in FEATURES)}]"
STORED_FEATURES = ", ".join(
    f"{name}::FLOAT AS {name}" if name in NUMERIC_STRING_COLUMNS else name
    for name in FEATURES
)

LABELLED_CTE = f"""
labelled AS (
    SELECT *, {CLASS_EXPR} AS class
    FROM tracking JOIN tackles USING (game_id, play_id, player_id)
    WHERE {CLASS_EXPR} IS NOT NULL
)"""

EXAMPLES_CTE = f"""{LABELLED_CTE},
candidates AS (
    SELECT * REPLACE (
        CASE WHEN play_direction = 'left' THEN 0 ELSE 1 END AS play_direction,
        {finite_or_null("dis")} AS dis,
        {parse_number("o")} AS o,
        {parse_number("dir")} AS dir,
        {parse_number("pass_length")} AS pass_length,
        {parse_number("defenders_in_the_box")} AS defenders_in_the_box,
        {finite_or_null("pre_snap_home_team_win_probability")} AS pre_snap_home_team_win_probability,
        {finite_or_null("pre_snap_visitor_team_win_probability")} AS pre_snap_visitor_team_win_probability
    )
    FROM labelled JOIN plays USING (game_id, play_id)
    WHERE play_nullified_by_penalty <> 'Y'
),
examples AS (
    SELECT * FROM candidates WHERE {" AND ".join(f"{name} IS NOT NULL" for name in FEATURES)}
)"""


def cells(table: str) -> str:
    """The relations ``numbered`` and ``cells``: one row per row of ``table`` and feature."""
    return f"""
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {table}),
cells AS (
    SELECT row_no, {ID_COLUMNS}, class, unnest(range({len(FEATURES)})) AS feature_no,
        unnest({FEATURE_NAMES}) AS feature, unnest({FEATURE_VALUES}) AS value
    FROM numbered
)"""
