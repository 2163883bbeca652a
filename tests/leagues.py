"""Generators for two complete synthetic test datasets: one valid and one deliberately corrupted."""

import csv
import hashlib
import io
import itertools
import random

from creaseline.schemas import RAW_DELIVERIES, RAW_MATCHES
from tests.records import (
    make_aliases,
    make_ball,
    make_event,
    make_match,
    make_source_file,
    make_update,
    make_wicket,
)

TEAMS = ["Owls", "Foxes", "Hares"]
SEASON_DATES = {"1999/00": "2000-01-15", "2011": "2011-04-15", "2014": "2014-04-15"}
LABELS = {
    "season": list(SEASON_DATES),
    "match_type": ["League", "Final", "Eliminator"],
    "result": ["runs", "wickets", "tie", "no result"],
    "toss_decision": ["bat", "field"],
    "super_over": ["Y", "N"],
    "method": ["D/L"],
    "extras_type": ["wides", "noballs", "byes", "legbyes", "penalty"],
    "dismissal_kind": ["bowled", "caught", "run out", "retired hurt"],
}
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
HARD_SPACE = "\N{NO-BREAK SPACE}"


def _generate_innings(
    rng: random.Random, match_id: int, inning: int, batting_team: str, bowling_team: str
) -> list[dict]:
    balls = []
    for over, ball_number in itertools.product((0, 1, 12), range(1, 8)):
        batter, non_striker = (
            f"{batting_team[0]}{position} Bat" for position in rng.sample(range(4), 2)
        )
        outcomes = [
            {"runs": rng.choice([0, 0, 1, 1, 2, 4, 6])},
            {"extras": 1, "extras_type": rng.choice(LABELS["extras_type"])},
            make_wicket("bowled", batter),
            make_wicket("caught", batter, f"{bowling_team[0]}0 Bat"),
            make_wicket("run out", non_striker, f"{bowling_team[0]}1 Bat"),
        ]
        context = {
            "inning": inning,
            "over": over,
            "batting_team": batting_team,
            "bowling_team": bowling_team,
        }
        players = {
            "batter": batter,
            "non_striker": non_striker,
            "bowler": f"{bowling_team[0]}{over} Bowl",
        }
        balls.append(
            make_ball(
                match_id,
                ball_number,
                **context,
                **players,
                **rng.choices(outcomes, [20, 3, 1, 1, 1])[0],
            )
        )
    return balls


def generate_valid_league(seed: int = 1, meetings: int = 1) -> dict[str, list[dict]]:
    """Generate input tables for a three-team, three-season league that passes every data quality check."""
    rng = random.Random(seed)
    matches = []
    deliveries = []
    schedule = itertools.product(
        SEASON_DATES, itertools.permutations(TEAMS, 2), range(meetings)
    )
    for match_id, (season, (team1, team2), _) in enumerate(schedule, 1):
        first_innings = _generate_innings(rng, match_id, 1, team1, team2)
        deliveries += first_innings + _generate_innings(rng, match_id, 2, team2, team1)
        outcome = rng.choice(
            [{"winner": team1}, {"winner": team2, "result": "wickets"}]
        )
        outcome["result_margin"] = float(rng.randint(1, 10))
        if match_id == 1:
            outcome = {
                "winner": team1,
                "result": "tie",
                "result_margin": None,
                "super_over": "Y",
            }
        matches.append(
            make_match(
                match_id,
                season=season,
                date=SEASON_DATES[season],
                team1=team1,
                team2=team2,
                toss_winner=team2,
                toss_decision=LABELS["toss_decision"][match_id % 2],
                target_runs=sum(row["total_runs"] for row in first_innings) + 1.0,
                **outcome,
            )
        )
    matches[0] |= {"team1": "Old Owls", "venue": "North Oval, Northby", "city": None}
    matches[1] |= {"city": "Old Northby"}
    return {
        "raw_matches": matches,
        "raw_deliveries": deliveries,
        "team_aliases": make_aliases({"Old Owls": "Owls"}),
        "venue_aliases": make_aliases({"North Oval, Northby": "North Oval"}),
        "city_aliases": make_aliases({"Old Northby": "Northby"}),
        "venue_cities": [{"venue": "North Oval", "city": "Northby"}],
        "allowed_labels": [
            {"field_name": name, "allowed_label": label}
            for name in LABELS
            for label in LABELS[name]
        ],
    }


EDGE_CASE_TEAMS = [*TEAMS, "Old Owls", "Older Owls", "owls", "All", "", "Strangers"]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    ".",
    "NA",
    "o0 bat",
    "O.0. Bat",
    f"O0{HARD_SPACE}Bat",
    "F0 Bat",
    'D "Dash" O\'Neil, Jr',
    "Łuk É",
    "łuk é",
    "two\nlines",
    "carriage\r\nreturn",
    "back\\slash",
    "\N{CRICKET BAT AND BALL}",
    "\N{REPLACEMENT CHARACTER}",
]
EDGE_CASE_MATCH_VALUES = {
    "season": [
        " 2014",
        f"2011{WIDE_SPACE}",
        "\t1999/00\n",
        "1999",
        "2010/11",
        "All",
        "",
        " ",
        "unknown",
        "99x",
    ],
    "city": [None, None, "", "Southby", "Old Northby", "Older Northby"],
    "date": [
        "2014-02-30",
        "2014-4-1",
        "01/04/2014",
        " 2014-04-01",
        "2014-04-01\n",
        "2014-04-01T10",
        "",
        "2012-02-29",
    ],
    "match_type": [None, "Final", "Eliminator", "Friendly"],
    "player_of_match": EDGE_CASE_NAMES,
    "venue": [
        "North Oval, Northby",
        "north-oval",
        "South Park",
        "Ring A",
        "Ring B",
        "",
        HARD_SPACE,
        "?!",
        "All",
    ],
    "team1": EDGE_CASE_TEAMS,
    "team2": EDGE_CASE_TEAMS,
    "toss_winner": [None, *EDGE_CASE_TEAMS],
    "toss_decision": [None, "Bat", ""],
    "winner": [None, None, *EDGE_CASE_TEAMS],
    "result": ["tie", "no result", "no result", "abandoned", "Runs"],
    "result_margin": [None, 0.0, -4.0, 2.5, 196.0, float("nan")],
    "target_runs": [None, 0.0, 55.5],
    "target_overs": [None, 9.2],
    "super_over": [None, "Y", "y"],
    "method": ["D/L", "", "VJD"],
    "umpire1": EDGE_CASE_NAMES,
}
EDGE_CASE_BALL_VALUES = {
    "match_id": [-5, 9_000, 2**62],
    "inning": [0, 3, 4],
    "batting_team": EDGE_CASE_TEAMS,
    "bowling_team": EDGE_CASE_TEAMS,
    "over": [-1, 4, 19, 70],
    "ball": [-1, 0, 1, 17, 65],
    "batter": EDGE_CASE_NAMES,
    "bowler": EDGE_CASE_NAMES,
    "non_striker": EDGE_CASE_NAMES,
    "batsman_runs": [-1, -300, 4, 6],
    "extra_runs": [-1, 5],
    "total_runs": [-400, 0, 7],
    "extras_type": ["wides", "Wides", "", "noballs", "byes"],
    "is_wicket": [1, 2, -9],
    "player_dismissed": EDGE_CASE_NAMES,
    "dismissal_kind": [
        None,
        "",
        "stumped",
        "run out",
        "retired hurt",
        "retired out",
        "hit wicket",
    ],
    "fielder": EDGE_CASE_NAMES,
}


def _corrupt_row(
    rng: random.Random, row: dict, edge_case_values: dict[str, list], probability: float
) -> dict:
    return row | {
        column: rng.choice(values)
        for column, values in edge_case_values.items()
        if rng.random() < probability
    }


def _generate_csv_file(
    rng: random.Random, file_id: int, dataset: str, columns: list[str], rows: list[dict]
) -> dict:
    header = rng.sample([*columns, "note"], len(columns) + rng.choice([0, 1, 1]))
    malformed_cells = ["four", " 1", "+1", "1e3", "007", "-0", "99999999999", "9" * 20]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(header)
    for row in rows:
        null_marker = rng.choice(["", "NA", "N/A", "NaN", "null", "None"])
        cells = [
            (
                null_marker
                if row.get(column) is None
                else " ".join(str(row[column]).splitlines())
            )
            for column in header
        ]
        cells = [
            rng.choice(malformed_cells) if rng.random() < 0.02 else cell
            for cell in cells
        ]
        writer.writerow(
            rng.choices(
                [cells, [], cells[:-1], [*cells, ""], header], [20, 1, 1, 1, 1]
            )[0]
        )
    content = buffer.getvalue()[: rng.choice([None, None, -1, -9])]
    digest = hashlib.sha256(content.encode()).hexdigest()
    return make_source_file(
        file_id,
        dataset,
        content,
        rng.choice([digest, digest.upper(), digest[::-1], None]),
    )


def generate_dirty_league(seed: int = 1) -> dict[str, list[dict]]:
    """Generate a larger league with about half the matches randomly corrupted, plus a feed, updates and CSV files."""
    rng = random.Random(seed)
    tables = generate_valid_league(seed, meetings=6)
    matches = [
        _corrupt_row(rng, row, EDGE_CASE_MATCH_VALUES, 0.3 * (row["id"] % 2))
        for row in tables["raw_matches"]
    ]
    balls = [row for row in tables["raw_deliveries"] if row["match_id"] % 25]
    balls = [
        _corrupt_row(rng, row, EDGE_CASE_BALL_VALUES, 0.02 * (row["match_id"] % 3 == 0))
        for row in balls
    ]
    balls += rng.sample(balls, 12) * 2
    rng.shuffle(balls)

    feed_balls = [row for row in balls if row["match_id"] > 104] * 2
    feed = [
        make_event(
            event_id,
            _corrupt_row(rng, row, EDGE_CASE_BALL_VALUES, 0.02),
            minute=5 * rng.randrange(400),
            delay=rng.choice([-2.5, 0.25, 600, 600.001, 90_000]),
            revision=rng.randint(1, 3),
            is_void=rng.random() < 0.1,
        )
        for event_id, row in enumerate(feed_balls)
    ]
    updated_matches = [
        _corrupt_row(rng, row, EDGE_CASE_MATCH_VALUES, 0.05)
        for row in rng.choices([*matches[:12], make_match(500)], k=40)
    ]
    updates = [
        make_update(update_id, row, minute=rng.randrange(3))
        for update_id, row in enumerate(updated_matches)
    ]
    files = [
        *[
            _generate_csv_file(
                rng, file_id, "matches", RAW_MATCHES.names, rng.sample(matches, 20)
            )
            for file_id in range(8)
        ],
        *[
            _generate_csv_file(
                rng, file_id, "deliveries", RAW_DELIVERIES.names, rng.sample(balls, 60)
            )
            for file_id in range(8, 16)
        ],
        make_source_file(16, "matches", ""),
        make_source_file(17, "matches", "id,season\r\n"),
        make_source_file(18, "scorecards", "id\n1\n"),
    ]
    return tables | {
        "raw_matches": matches,
        "raw_deliveries": balls,
        "delivery_feed": feed + rng.sample(feed, 30),
        "match_updates": updates + updates[:3],
        "source_files": files,
        "team_aliases": make_aliases(
            {"Old Owls": "Owls", "Older Owls": "Old Owls", "Unused": "Hares"}
        ),
        "venue_aliases": make_aliases(
            {"North Oval, Northby": "North Oval", "?!": "!?"}
            | {"Ring A": "Ring B", "Ring B": "Ring C", "Ring C": "Ring A"}
        ),
        "city_aliases": make_aliases(
            {"Old Northby": "Northby", "Older Northby": "Old Northby"}
        ),
        "allowed_labels": [
            *tables["allowed_labels"],
            {"field_name": "city", "allowed_label": "Northby"},
        ],
    }
