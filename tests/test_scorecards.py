"""Test result reconciliation, irregular overs, squads and fielding against hand-calculated values."""

from creaseline.analysis.squads import fielding_summary
from creaseline.plans.cleaning import standardize_calendar
from creaseline.quality.scorecards import irregular_overs, reconcile_results
from creaseline.queries import QUERIES
from tests.records import (
    make_aliases,
    make_ball,
    make_input_frame,
    make_match,
    sorted_rows,
    make_wicket,
    write_input_folder,
)


def make_dated_matches(spark, *matches):
    return standardize_calendar(make_input_frame(spark, "raw_matches", matches))


def test_reconcile_results_checks_result_type_and_margin_against_deliveries(spark):
    matches_df = make_dated_matches(
        spark,
        make_match(1, result_margin=2.0),
        make_match(2, result="wickets", result_margin=10.0),
        make_match(3, result="tie", result_margin=None),
        make_match(4, method="D/L"),
        make_match(5),
    )
    chase_balls = [
        make_ball(1, inning=2, runs=2),
        make_ball(2, inning=2, runs=6, **make_wicket("run out")),
        make_ball(3, inning=2, runs=4),
    ]
    other_balls = [
        make_ball(3, inning=3, runs=6),
        make_ball(4, inning=2),
        *[make_ball(match_id, runs=4) for match_id in range(1, 6)],
    ]
    reconciled_df = reconcile_results(
        matches_df, make_input_frame(spark, "raw_deliveries", chase_balls + other_balls)
    )
    assert sorted_rows(
        reconciled_df.select("match_id", "replayed_result", "replayed_margin", "agrees")
    ) == [
        (1, "runs", 2, True),
        (2, "wickets", 9, False),
        (3, "tie", None, True),
    ]


def test_irregular_overs_ignores_wides_and_short_final_over(spark):
    balls_per_over = {0: 6, 1: 5, 2: 12, 5: 6, 6: 2}
    balls = [
        make_ball(over=over, number=index % 6 + 1)
        for over, ball_count in balls_per_over.items()
        for index in range(ball_count)
    ]
    irregular_df = irregular_overs(
        make_input_frame(
            spark, "raw_deliveries", [*balls, make_ball(number=7, extras_type="wides")]
        )
    )
    assert sorted_rows(
        irregular_df.select("over", "legal_balls", "overs_missing_before")
    ) == [(1, 5, 0), (2, 12, 0), (5, 6, 2)]


def test_fielding_credits_return_catch_to_bowler_and_skips_run_out_without_fielder(
    spark,
):
    wickets = [
        make_wicket("caught and bowled"),
        make_wicket("run out"),
        make_wicket("bowled", fielder="K Kauri"),
    ]
    wickets += [
        make_wicket(kind, fielder="K Kauri")
        for kind in ("caught", "stumped", "run out")
    ]
    fielding_df = fielding_summary(
        make_dated_matches(spark, make_match()),
        make_input_frame(spark, "raw_deliveries", [make_ball(**w) for w in wickets]),
    )
    assert sorted_rows(fielding_df) == [
        ("2014", "F Fir", 1, 0, 0, 1),
        ("2014", "K Kauri", 1, 1, 1, 3),
    ]


def test_all_rounder_has_one_squad_row_and_each_match_counts_once(spark, tmp_path):
    second_innings_ball = make_ball(
        inning=2,
        runs=1,
        batting_team="Foxes",
        bowling_team="Old Owls",
        batter=None,
        bowler="A Ash",
    )
    input_dir = write_input_folder(
        tmp_path,
        raw_matches=[make_match()],
        raw_deliveries=[make_ball(runs=4), second_innings_ball],
        team_aliases=make_aliases({"Old Owls": "Owls"}),
    )
    assert sorted_rows(QUERIES["team_squads"](spark, input_dir)) == [
        ("2014", "Foxes", "F Fir", 1, 0, 0, 1, 4, 0, 0),
        ("2014", "Owls", "A Ash", 1, 4, 1, 1, 1, 0, 0),
    ]
