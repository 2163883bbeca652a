"""Scorecards shuffle players' totals, not overs. The balls are made up for the tests, some with faults on purpose."""

import pytest

from creaseline.analysis.scorecards import match_scorecards
from tests.plans import count_shuffled_rows
from tests.records import (
    make_ball,
    collect_by_key,
    make_input_frame,
    sorted_rows,
    make_wicket,
)


def make_dot_balls(over: int | None, count: int = 6, **overrides) -> list[dict]:
    return [
        make_ball(1, number, over=over, **overrides) for number in range(1, count + 1)
    ]


def test_shuffle_size_scales_with_players_not_overs(spark, tmp_path):
    balls = [
        row
        for over in range(20)
        for row in make_dot_balls(over, bowler=["F Fir", "G Gum"][over % 2])
    ]
    make_input_frame(spark, "raw_deliveries", balls).coalesce(1).write.parquet(
        path := str(tmp_path / "balls")
    )
    num_players = 4
    assert (
        0
        < count_shuffled_rows(match_scorecards(spark.read.parquet(path)))
        <= 2 * num_players
    )


@pytest.mark.parametrize("tasks", [1, 5])
def test_evaluates_maidens_per_over_regardless_of_partitioning(spark, tasks):
    maiden_balls = [
        *make_dot_balls(0),
        *make_dot_balls(20),
        *make_dot_balls(-1),
        *make_dot_balls(2**31 - 1),
        *make_dot_balls(None),
        *make_dot_balls(3, 3),
        *make_dot_balls(3, 3),
        *make_dot_balls(4, 4),
        make_ball(1, 5, runs=2, over=4),
        make_ball(1, 6, runs=-2, over=4),
        *make_dot_balls(5, extras=1, extras_type="byes"),
        *make_dot_balls(6, total_runs=None),
    ]
    non_maiden_balls = [
        *make_dot_balls(40, runs=1),
        *make_dot_balls(-20, runs=1),
        *make_dot_balls(19, 5),
        *make_dot_balls(8, 3),
        *make_dot_balls(28, 3),
        *make_dot_balls(9, 5),
        make_ball(1, 6, over=9, extras_type="wides"),
        *make_dot_balls(10, 3),
        *make_dot_balls(10, 3, bowler="G Gum"),
        *make_dot_balls(11, bowler=None),
    ]
    scorecards_df = match_scorecards(
        make_input_frame(
            spark, "raw_deliveries", maiden_balls + non_maiden_balls
        ).repartition(tasks)
    )
    assert sorted_rows(scorecards_df.filter("player_role = 'bowling'")) == [
        (1, 1, "bowling", "F Fir", 1, 12, 85, None, None, 0, 9),
        (1, 1, "bowling", "G Gum", 2, 0, 3, None, None, 0, 0),
    ]


def test_keeps_earliest_dismissal_despite_duplicates_and_nulls(spark):
    balls = [
        make_ball(
            None,
            1,
            runs=4,
            batter="B Birch",
            non_striker="A Ash",
            **make_wicket("retired hurt", "B Birch"),
        ),
        *[make_ball(None, 2, **make_wicket("stumped"))] * 2,
        make_ball(None, 2, **make_wicket(None)),
        make_ball(None, 3, **make_wicket("bowled")),
        make_ball(None, 4, **make_wicket("stumped")),
        make_ball(None, 5, batter=None, non_striker=None, **make_wicket(None, "")),
        make_ball(None, 6, batter=None, non_striker=None, **make_wicket("run out", "")),
    ]
    scorecards_df = match_scorecards(make_input_frame(spark, "raw_deliveries", balls))
    assert {
        player: tuple(row)
        for player, row in collect_by_key(scorecards_df, "player").items()
    } == {
        "B Birch": (None, 1, "batting", "B Birch", 1, 4, 1, False, None, None, None),
        "A Ash": (None, 1, "batting", "A Ash", 2, 0, 5, True, "stumped", None, None),
        "": (None, 1, "batting", "", 3, 0, 0, True, None, None, None),
        "F Fir": (None, 1, "bowling", "F Fir", 1, 4, 8, None, None, 4, 0),
    }
