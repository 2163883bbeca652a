"""Query tests on three small leagues, with expected values calculated by hand independently of the SQL."""

from hashlib import sha256

import pytest

from creaseline.queries import QUERIES
from tests.records import (
    make_aliases,
    make_ball,
    make_match,
    sorted_rows,
    make_source_file,
    make_wicket,
    write_input_folder,
)

CHASE_FIELDS = {
    "inning": 2,
    "batting_team": "Foxes",
    "bowling_team": "Owls",
    "batter": "F Fir",
    "bowler": "B Birch",
}
LEAGUE = {
    "team_aliases": make_aliases({"Old Owls": "Owls"}),
    "raw_matches": [
        make_match(1, season=" 2013", team1="Old Owls", target_runs=15.0),
        make_match(2, result="tie", winner="Foxes", toss_winner="Foxes"),
        make_match(3, result="wickets", winner="Foxes"),
    ],
    "raw_deliveries": [
        make_ball(1, 1, runs=4),
        make_ball(1, 2, extras=1, extras_type="wides"),
        *[make_ball(1, 3, **make_wicket("bowled"))] * 2,
        make_ball(1, 4, runs=6, extras=1, extras_type="noballs", batter="C Cedar"),
        make_ball(
            1,
            1,
            over=1,
            extras=2,
            extras_type="byes",
            batter="C Cedar",
            **make_wicket("run out", "B Birch"),
        ),
        *[
            make_ball(1, number, non_striker=None, **CHASE_FIELDS)
            for number in range(1, 7)
        ],
        make_ball(2, runs=1, **make_wicket("retired hurt")),
        make_ball(9, runs=-1, total_runs=6),
    ],
}
SUMMARY_ROWS = [
    ("batting_summary", 4),
    ("bowling_summary", 3),
    ("innings_summary", 4),
    ("match_summary", 3),
    ("team_season_summary", 4),
]

# Owls and Foxes exactly meet the minimum sample sizes; Hares, Moles and Short are one below. Sixteen batters tie.
LONG_LEAGUE = {
    "raw_matches": [
        *[make_match(i, winner="Owls" if i < 20 else "Foxes") for i in range(25)],
        *[
            make_match(i, winner="Owls" if i < 35 else "Foxes", toss_winner="Foxes")
            for i in range(25, 50)
        ],
        *[
            make_match(
                i, team1="Hares", team2="Moles", winner="Hares", toss_winner=None
            )
            for i in range(50, 99)
        ],
    ],
    "raw_deliveries": [
        *[make_ball(runs=2)] * 1100,
        *[make_ball(**make_wicket("bowled"))] * 100,
        *[make_ball(batter="C Cedar", bowler="Short")] * 1199,
        *[make_ball(batter=None, bowler=None)] * 601,
        *[
            make_ball(runs=6, **CHASE_FIELDS | {"batter": f"P{i:02}"})
            for i in range(1, 17)
        ],
    ],
}

# Synthetic data with chained aliases, misspelled names and undocumented labels.
DIGEST = sha256("é\n".encode()).hexdigest()
MESSY_LEAGUE = {
    "team_aliases": make_aliases({"Older Owls": "Old Owls", "Old Owls": "Owls"}),
    "venue_aliases": make_aliases({"The Ring": "North Oval"}),
    "venue_cities": [{"venue": "North Oval", "city": "Northby"}],
    "allowed_labels": [
        {"field_name": "toss_decision", "allowed_label": label}
        for label in ("bat", "field")
    ],
    "raw_matches": [
        make_match(1, team1="Older Owls", venue="The Ring", city=None, super_over="Y"),
        make_match(2, city="Southby", toss_decision="Bat", super_over="Y"),
        make_match(
            3,
            venue="north-oval, East",
            city=None,
            umpire1=" ",
            player_of_match="a. ash",
            super_over="y",
        ),
    ],
    "raw_deliveries": [
        make_ball(runs=1),
        *[make_ball(runs=4, inning=3)] * 2,
        make_ball(runs=2, inning=4),
    ],
    "source_files": [
        make_source_file(1, "matches", "é\n", DIGEST.upper()),
        make_source_file(2, "matches", "é\r\n", DIGEST),
        make_source_file(3, "matches", ""),
    ],
}


def _normalize_rows(rows: list[tuple]) -> list[str]:
    return sorted(
        repr([round(cell, 9) if isinstance(cell, float) else cell for cell in row])
        for row in rows
    )


def test_applies_season_thresholds_and_rounds_half_up(spark, tmp_path):
    balls = [
        make_ball(runs=1),
        *[make_ball()] * 159,
        *[make_ball(batter="Short", bowler="Brief")] * 99,
    ]
    input_dir = write_input_folder(
        tmp_path, raw_matches=[make_match()], raw_deliveries=balls
    )
    charts_df = QUERIES["player_charts_by_selection"](spark, input_dir).filter(
        "chart LIKE '%rate'"
    )
    assert sorted_rows(charts_df.select("selection", "player")) == [
        ("2014", "A Ash"),
        ("2014", "F Fir"),
    ]
    assert (
        QUERIES["batting_career"](spark, input_dir)
        .filter("runs = 1")
        .first()
        .strike_rate
        == 0.63
    )


def test_team_squads_counts_matches_the_team_did_not_play_as_foreign(spark, tmp_path):
    input_dir = write_input_folder(
        tmp_path,
        raw_matches=[make_match()],
        raw_deliveries=[make_ball(batting_team="Hares")],
    )
    squads_df = QUERIES["team_squads"](spark, input_dir).select(
        "team", "matches", "foreign_matches"
    )
    assert sorted_rows(squads_df) == [("Foxes", 1, 0), ("Hares", 1, 1)]
