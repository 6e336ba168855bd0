"""Test jobs against hand-computed results for a small synthetic season."""

import math

import pytest

from tacklewise.plans import (
    balancing,
    deliveries,
    importance,
    leaderboards,
    merging,
    quality,
)
from tests.made_up import make_tackle, to_csv_line, make_frame, make_play, write_sources

WEEK_1 = "tracking_week_1.csv"
WEEK_2 = "tracking_week_2.csv"

# The malformed lines are also synthetic.
INPUT_CSV_FILES = {
    "a/games.csv": [
        "game_id,season,week,...",
        '1,2022,1,09/08/2022,20:20:00,AAA,"B,""B""",10,NA',
        "2,2022,??,09/15/2022,,CCC,AAA,1.5,3",
        "3,2022,3",
        "  ",
    ],
    "a/tackles.csv": [
        "game_id,play_id,...",
        "1,1,10,1,0,0,0",
        "1,1,10,1,0,0,0",
        "#1,1,11,1,0,0,0",
        "1,2,11,0,NA,0,1",
        "1,1,NA,1,0,0,0",
    ],
    "b/tracking_week_07.csv": [
        to_csv_line("tracking", make_frame(1, 1, 10, 1)),
        to_csv_line("tracking", make_frame(1, 1, 10, 2)),
        to_csv_line("tracking", make_frame(1, 1, 10, 3)) + ",0",
    ],
    "b/Games.csv": ["game_id,season,...", "1,2022,1,09/08/2022,20:20:00,AAA,BBB,10,7"],
}

SEASON = {
    "tracking": [
        make_frame(1, 1, 10, 1, dis=0.1),
        make_frame(1, 1, 10, 2, dis=0.2),
        make_frame(1, 1, 10, 2, dis=0.2),
        make_frame(1, 1, None, 1, club="football", o="NA", dir="NA"),
        make_frame(1, 1, 11, 1, club="BBB", dis=0.9, o="270"),
        make_frame(1, 2, 10, 1, file_name=WEEK_2),
        make_frame(2, 1, 12, 1, club="CCC"),
        make_frame(4, 1, 13, 1, club=None, dis=math.inf, file_name="late.csv"),
    ],
    "games": [
        {"game_id": number, "season": 2022, "week": number} for number in (1, 2, 3)
    ],
    "plays": [
        make_play(1, 1),
        make_play(1, 2, play_nullified_by_penalty="Y"),
        make_play(4, 1),
        make_play(5, 1),
    ],
    "players": [
        {"player_id": 10, "display_name": "Ann", "roster_position": "CB"},
        {"player_id": 11, "display_name": "Bo", "roster_position": "NA"},
        {"player_id": 14, "display_name": "Bo"},
    ],
    "tackles": [
        make_tackle(1, 1, 10),
        make_tackle(1, 1, 10),
        make_tackle(1, 1, 11, made=False),
        make_tackle(1, 2, 10, made=False),
        make_tackle(4, 1, 13, forced_fumble=1, missed_tackle=1),
        make_tackle(5, 1, 11, tackle=0, assist=1),
    ],
    "csv_lines": [
        {"file_name": name, "line_no": number, "line_text": line}
        for name, lines in INPUT_CSV_FILES.items()
        for number, line in enumerate(lines, start=1)
    ],
}

EXPECTED = {
    merging.join_coverage: [
        ("tracking_games", 5, 3, 2, 10),
        ("with_plays", 7, 3, 1, 11),
        ("players_tackles", 5, 1, 1, 7),
        ("wide", 9, 5, 2, 16),
    ],
    merging.cleaning_stage_funnel: [
        (1, "merged", 16, 67),
        (2, "narrowed", 16, 33),
        (3, "no_penalty", 10, 33),
        (4, "recoded", 10, 18),
        (5, "complete", 7, 18),
    ],
    quality.week_label_audit: [
        (1, WEEK_1, 1, 1, 5, "match"),
        (1, WEEK_2, 2, 1, 1, "late"),
        (2, WEEK_1, 1, 2, 1, "early"),
        (4, "late.csv", None, None, 1, "no_game"),
    ],
    quality.unmatched_tackles: [
        (4, 1, 13, True, True, False, False, 1),
        (5, 1, 11, False, True, False, True, 1),
    ],
    quality.tracking_preview: [
        (1, 1, 1, 10, 1, "AAA", "left", 0.1, "90", "180", WEEK_1),
        (2, 1, 1, 10, 2, "AAA", "left", 0.2, "90", "180", WEEK_1),
        (3, 1, 1, 10, 2, "AAA", "left", 0.2, "90", "180", WEEK_1),
        (4, 1, 1, 11, 1, "BBB", "left", 0.9, "270", "180", WEEK_1),
        (5, 1, 1, None, 1, "football", "left", 0.4, "NA", "NA", WEEK_1),
        (6, 1, 2, 10, 1, "AAA", "left", 0.4, "90", "180", WEEK_2),
        (7, 2, 1, 12, 1, "CCC", "left", 0.4, "90", "180", WEEK_1),
        (8, 4, 1, 13, 1, None, "left", math.inf, "90", "180", "late.csv"),
    ],
    leaderboards.player_tackle_totals: [
        (10, True, "Ann", "CB", 1, 1, 0, 0, 0.5),
        (11, True, "Bo", "NA", 0, 1, 1, 0, 0.0),
        (13, False, None, None, 1, 0, 0, 1, 1.0),
        (14, True, "Bo", None, 0, 0, 0, 0, None),
    ],
    leaderboards.weekly_team_leaderboards: [
        (1, 1, 1, "AAA", 6),
        (1, 0, 1, "BBB", 1),
        (2, 0, 1, "AAA", 1),
        (None, 1, 1, None, 1),
    ],
    leaderboards.leaderboards_from_csv: [
        ("team_made", 1, "AAA", None, None, 4),
        ("team_missed", 1, None, None, None, 1),
        ("player_made", 1, None, 10, "Ann", 4),
        ("player_missed", 1, None, 11, "Bo", 1),
    ],
    balancing.class_balance: [
        (0, 1, 1 / 7, True, 5, 5.0),
        (1, 6, 6 / 7, False, 0, 0.0),
    ],
    importance.class_correlation_ranking: [
        ("top", 1, "o", -1.0),
        ("top", 2, "dis", -4.4 / math.sqrt(3.32 * 6)),
        ("bottom", 1, "dis", -4.4 / math.sqrt(3.32 * 6)),
        ("bottom", 2, "o", -1.0),
    ],
    deliveries.csv_file_audit: [
        ("a/games.csv", "games", None, 5, 1, 1, 2, 1),
        ("a/tackles.csv", "tackles", None, 6, 1, 0, 4, 1),
        ("b/tracking_week_07.csv", "tracking", 7, 3, 0, 0, 2, 1),
        ("b/Games.csv", None, None, 2, 1, 0, 0, 1),
    ],
    deliveries.games_file_ingest: [
        (
            "a/games.csv",
            2,
            1,
            2022,
            1,
            "09/08/2022",
            "20:20:00",
            "AAA",
            'B,"B"',
            10,
            None,
        ),
        ("a/games.csv", 3, 2, 2022, None, "09/15/2022", None, "CCC", "AAA", None, 3),
    ],
    deliveries.tackles_file_ingest: [
        ("a/tackles.csv", 2, 1, 1, 10, 1, 0, 0, 0),
        ("a/tackles.csv", 3, 1, 1, 10, 1, 0, 0, 0),
        ("a/tackles.csv", 5, 1, 2, 11, 0, None, 0, 1),
        ("a/tackles.csv", 6, 1, 1, None, 1, 0, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def season_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("by_hand"), SEASON)


def assert_rows(df, expected: list[tuple]) -> None:
    actual = sorted(map(tuple, df.collect()), key=repr)
    assert actual == [pytest.approx(row) for row in sorted(expected, key=repr)]


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_output_matches_expected_rows(spark, season_dir, job):
    assert_rows(job(spark, season_dir), EXPECTED[job])


def test_outer_joins_preserve_all_source_rows(spark, season_dir):
    merged_df = merging.merged_frames(spark, season_dir)
    assert (
        len(merged_df.columns),
        len(merging.select_cleaning_columns(merged_df).columns),
    ) == (67, 33)
    keys = ["game_id", "play_id", "player_id", "frame_id", "week"]
    assert_rows(
        merged_df.select(
            *keys, "season", "down", "player_display_name", "assist", "class"
        ),
        [
            *[(1, 1, 10, 1, 1, 2022, 2, "Ann", 0, 1)] * 2,
            *[(1, 1, 10, 2, 1, 2022, 2, "Ann", 0, 1)] * 4,
            (1, 1, None, 1, 1, 2022, 2, None, None, None),
            (1, 1, 11, 1, 1, 2022, 2, "Bo", 0, 0),
            (1, 2, 10, 1, 2, None, 2, "Ann", 0, 0),
            (2, 1, 12, 1, 1, None, None, None, None, None),
            (4, 1, 13, 1, None, None, 2, None, 0, 1),
            (2, None, None, None, 2, 2022, None, None, None, None),
            (3, None, None, None, 3, 2022, None, None, None, None),
            (5, 1, None, None, None, None, 2, None, None, None),
            (5, 1, 11, None, None, None, None, "Bo", 1, None),
            (None, None, 14, None, None, None, None, "Bo", None, None),
        ],
    )


def test_only_nulls_and_non_finite_numbers_count_as_missing(spark, season_dir):
    profile_df = quality.missing_value_profile(spark, season_dir)
    assert profile_df.count() == 18 + 9 + 35 + 7 + 7
    assert_rows(
        profile_df.filter(
            "column_name IN ('dis', 'o', 'x', 'roster_position', 'season', 'assist')"
        ),
        [
            ("tracking", "dis", 8, 1, 0.125),
            ("tracking", "o", 8, 1, 0.125),
            ("tracking", "x", 8, 8, 1.0),
            ("players", "roster_position", 3, 1, 1 / 3),
            ("games", "season", 3, 0, 0.0),
            ("tackles", "assist", 6, 0, 0.0),
        ],
    )


def test_schema_inference_uses_widest_type_per_column(spark, season_dir):
    inferred_df = deliveries.csv_schema_inference(spark, season_dir)
    assert inferred_df.count() == 9 + 7 + 17
    assert_rows(
        inferred_df.filter("file_name = 'a/games.csv'").drop("file_name"),
        [
            (1, "game_id", "bigint", "bigint", 0),
            (2, "season", "bigint", "bigint", 0),
            (3, "week", "string", "string", 0),
            (4, "game_date", "string", "string", 0),
            (5, "game_time_eastern", "string", "string", 0),
            (6, "home_team_abbr", "string", "string", 0),
            (7, "visitor_team_abbr", "string", "string", 0),
            (8, "home_final_score", "double", "double", 0),
            (9, "visitor_final_score", "string", "bigint", 1),
        ],
    )
