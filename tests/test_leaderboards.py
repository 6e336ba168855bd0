"""Check leaderboards against hand-computed results for a small synthetic season."""

import pytest

from tacklewise.plans import leaderboards
from tests.made_up import make_tackle, make_frame


@pytest.fixture
def season_dir(sources):
    """Player 1 has one long attempt, player 2 two short ones, and player 5 two untracked ones."""
    tracking = [make_frame(1, 1, 1, frame_id, club="BBB") for frame_id in (1, 2, 3)]
    tracking += [make_frame(1, play_id, 2, club="aaa") for play_id in (1, 2)]
    tracking += [make_frame(1, 1, 3, club="CCC"), make_frame(1, 1, 4, club="CCC")]
    tackles = [
        make_tackle(1, 1, 1),
        make_tackle(1, 1, 2),
        make_tackle(1, 2, 2),
        make_tackle(1, 1, 4, made=False),
    ]
    tackles += [make_tackle(1, 1, 3)] * 2 + [make_tackle(1, 1, 5), make_tackle(1, 2, 5)]
    players = [{"player_id": 1, "display_name": "Player One"}]
    return sources(tracking=tracking, tackles=tackles, players=players)


def board(df, name: str) -> list[tuple]:
    return [row[2:] for row in df.filter(df.board == name).orderBy("place").collect()]


def test_tackle_counts_fan_out_over_frames_and_duplicate_credits(spark, season_dir):
    result = leaderboards.tackle_leaderboards(spark, season_dir)
    assert board(result, "player_made") == [
        (None, 1, "Player One", 3),
        (None, 2, None, 2),
        (None, 3, None, 2),
    ]
    assert board(result, "team_missed") == [("CCC", None, None, 1)]


def test_event_leaderboards_count_distinct_attempts(spark, season_dir):
    leaders = board(leaderboards.event_leaderboards(spark, season_dir), "player_made")
    assert leaders == [
        (None, 2, None, 2),
        (None, 5, None, 2),
        (None, 1, "Player One", 1),
    ]


@pytest.mark.parametrize("named_only, last", [(False, [None]), (True, [])])
def test_tied_clubs_sort_in_byte_order_with_nulls_last(
    spark, season_dir, named_only, last
):
    result = leaderboards.tackle_leaderboards(spark, season_dir, 10, named_only)
    assert [club for club, *_ in board(result, "team_made")] == [
        "BBB",
        "CCC",
        "aaa",
        *last,
    ]
