"""Test cleaning and scoring rules on a dataset small enough to verify by hand."""

from datetime import date

import pytest

from creaseline.plans.layers import Archive
from creaseline.schemas import CLEAN_TABLES, SUMMARY_TABLES
from tests.records import (
    make_aliases,
    make_ball,
    collect_by_key,
    make_match,
    make_wicket,
    write_input_folder,
)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Archive:
    matches = [
        make_match(
            1,
            season=" 2014 ",
            team1="Old Owls",
            winner="Old Owls",
            venue="North Oval, Northby",
            city=None,
        ),
        make_match(
            2,
            result="tie",
            winner="Foxes",
            super_over="Y",
            match_type="Eliminator",
            date="2014-02-30",
        ),
        make_match(
            3,
            season="2015",
            result="no result",
            winner=None,
            team1="Older Owls",
            match_type="Friendly",
        ),
    ]
    balls = [
        make_ball(1, 1),
        make_ball(1, 2, extras=1, extras_type="wides"),
        make_ball(1, 3, runs=4, extras=1, extras_type="noballs"),
        make_ball(1, 4, extras=2, extras_type="byes"),
        make_ball(1, 5, runs=6, batting_team="Old Owls"),
        make_ball(1, 6, **make_wicket("run out", "B Birch")),
        make_ball(1, 7, **make_wicket("retired hurt")),
        make_ball(1, 8, batter="C Cedar", **make_wicket("bowled", "C Cedar")),
        make_ball(
            2,
            1,
            inning=3,
            extras=1,
            extras_type="wides",
            batter="D Dale",
            bowler="G Gum",
        ),
        make_ball(99, 1, runs=1),
    ]
    input_dir = write_input_folder(
        tmp_path_factory.mktemp("by_hand"),
        raw_matches=matches,
        raw_deliveries=balls,
        team_aliases=make_aliases({"Old Owls": "Owls", "Older Owls": "Old Owls"}),
        venue_aliases=make_aliases({"North Oval, Northby": "North Oval"}),
        venue_cities=[{"venue": "North Oval", "city": "Filledby"}],
    )
    return Archive(spark, input_dir)


def get_fields(row, *names):
    return tuple(row[name] for name in names)


def test_tables_match_declared_schemas(archive):
    tables = archive.clean_layer.tables() | archive.tables()
    for name, schema in (CLEAN_TABLES | SUMMARY_TABLES).items():
        assert tables[name].schema.simpleString() == schema.simpleString()


def test_cleaning_resolves_aliases_non_recursively_and_fills_city_from_standard_venue(
    archive,
):
    matches = collect_by_key(archive.clean_matches, "match_id")
    assert get_fields(matches[1], "season_raw", "season_standard", "match_date") == (
        " 2014 ",
        "2014",
        date(2014, 4, 1),
    )
    assert get_fields(matches[1], "team1_standard", "city_raw", "city_standard") == (
        "Owls",
        None,
        "Filledby",
    )
    assert get_fields(matches[2], "match_date", "match_year", "city_standard") == (
        None,
        None,
        "Northby",
    )
    assert get_fields(matches[3], "team1_standard", "winner_standard") == (
        "Old Owls",
        None,
    )


def test_innings_summary_includes_long_overs_and_orphan_deliveries(archive):
    innings = collect_by_key(archive.innings_summary, "match_id")
    assert innings[1][5:] == (8, 6, 2, 14, 10, 4, 3, 1, 1, 1, 4, 14.0)
    assert get_fields(innings[2], "inning", "legal_balls", "run_rate") == (3, 0, None)
    assert get_fields(innings[99], "season", "total_runs") == (None, 1)


def test_tie_has_winner_but_no_loser_and_unplayed_match_has_null_totals(archive):
    matches = collect_by_key(archive.match_summary, "match_id")
    columns = (
        "match_decided",
        "toss_winner_is_match_winner",
        "losing_team",
        "match_stage",
        "match_total_runs",
    )
    assert get_fields(matches[1], *columns) == (True, True, "Foxes", "League", 14)
    assert get_fields(matches[2], *columns) == (True, False, None, "Playoffs", 1)
    assert get_fields(matches[3], *columns) == (False, None, None, None, None)


def test_win_percentage_counts_only_decided_matches(archive):
    teams = collect_by_key(archive.team_season_summary, "season", "team")
    assert teams["2014", "Owls"][2:] == (
        2,
        1,
        1,
        0,
        1,
        0,
        100.0,
        15,
        0,
        7.5,
        0.0,
        0,
        1,
        2,
        1,
        1,
        100.0,
    )
    assert get_fields(
        teams["2014", "Foxes"], "wins", "ties", "total_wickets_taken"
    ) == (0, 1, 1)
    assert get_fields(
        teams["2015", "Foxes"], "no_results", "win_percentage", "total_runs_scored"
    ) == (1, None, 0)


def test_balls_faced_include_noballs_but_not_wides_and_dismissals_exclude_retired_hurt(
    archive,
):
    batters = collect_by_key(archive.batting_summary, "batter")
    assert set(batters) == {"A Ash", "C Cedar", "D Dale"}
    assert batters["A Ash"][2:] == (
        1,
        10,
        6,
        1,
        1,
        10,
        3,
        0,
        1000 / 6,
        None,
        100.0,
        50.0,
    )
    assert get_fields(
        batters["C Cedar"], "dismissals", "batting_average", "boundary_percentage"
    ) == (1, 0.0, None)
    assert get_fields(batters["D Dale"], "matches", "balls_faced", "strike_rate") == (
        1,
        0,
        None,
    )


def test_runs_conceded_include_wides_but_not_byes_and_wickets_exclude_run_outs(archive):
    bowlers = collect_by_key(archive.bowling_summary, "bowler")
    assert bowlers["F Fir"][2:] == (1, 6, 1.0, 12, 1, 12.0, 4, 400 / 6, 1, 1)
    assert get_fields(
        bowlers["G Gum"], "runs_conceded", "economy_rate", "dot_ball_percentage"
    ) == (1, None, None)
