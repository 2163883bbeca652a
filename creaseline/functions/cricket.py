"""Cricket scoring conventions. The delivery expressions work on raw, cleaned and live rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creaseline.functions.logic import is_one_of
from creaseline.functions.rates import Rate
from creaseline.schemas import RUN_COLUMNS

BALLS_PER_OVER = 6
OVERS_PER_INNINGS = 20
WICKETS_PER_INNINGS = 10
REGULAR_INNINGS = 2

# Categorical values in the source data, grouped by how they affect the statistics.
REBOWLED_EXTRAS = ("wides", "noballs")
EXTRAS_NOT_CHARGED_TO_BOWLER = ("byes", "legbyes", "penalty")
BOWLER_DISMISSALS = (
    "bowled",
    "caught",
    "caught and bowled",
    "lbw",
    "stumped",
    "hit wicket",
)
DECIDED_RESULTS = ("runs", "wickets")
UNDECIDED_RESULTS = ("tie", "no result")
PLAYOFF_MATCH_TYPES = (
    "Qualifier 1",
    "Qualifier 2",
    "Eliminator",
    "Semi Final",
    "Elimination Final",
    "3rd Place Play-Off",
)

RUN_RATE = Rate("total_runs", "legal_balls", BALLS_PER_OVER)
WIN_PERCENTAGE = Rate("wins", "decided_matches", 100)
TOSS_WIN_PERCENTAGE = Rate("toss_wins", "matches_played", 100)
STRIKE_RATE = Rate("runs", "balls_faced", 100)
ECONOMY_RATE = Rate("runs_conceded", "legal_balls", BALLS_PER_OVER)

TEAM_RATES = {
    "win_percentage": WIN_PERCENTAGE,
    "toss_to_match_win_percentage": Rate(
        "toss_match_wins", "toss_decided_matches", 100
    ),
}
BATTING_RATES = {
    "strike_rate": STRIKE_RATE,
    "batting_average": Rate("runs", "dismissals"),
    "boundary_percentage": Rate("boundary_runs", "runs", 100),
    "dot_ball_percentage": Rate("dot_balls", "balls_faced", 100),
}
BOWLING_RATES = {
    "economy_rate": ECONOMY_RATE,
    "dot_ball_percentage": Rate("dot_balls", "legal_balls", 100),
}


def ball_position() -> Column:
    """Return a numeric sort key that orders the deliveries of an innings by `over`, then `ball`."""
    # Use bitwise OR: Spark would reorder the terms of an addition, causing overflow for the minimum `over` value.
    return (F.col("over").cast("bigint") * 2**32).bitwiseOR(
        F.col("ball").cast("bigint") + 2**31
    )


def is_legal_ball() -> Column:
    """Check whether the delivery counts towards the over, i.e. is neither a wide nor a no-ball."""
    return ~is_one_of(F.col("extras_type"), *REBOWLED_EXTRAS)


def is_ball_faced() -> Column:
    """Check whether the delivery counts as a ball faced. No-balls count; wides do not."""
    return ~F.col("extras_type").eqNullSafe("wides")


def is_dot_ball() -> Column:
    """Check whether the delivery is legal and has zero total runs."""
    return is_legal_ball() & (F.col("total_runs") == 0)


def is_four() -> Column:
    """Check whether four runs were scored off the bat."""
    return F.col("batsman_runs") == 4


def is_six() -> Column:
    """Check whether six runs were scored off the bat."""
    return F.col("batsman_runs") == 6


def is_bowler_wicket() -> Column:
    """Check whether the dismissal is credited to the bowler."""
    return is_one_of(F.col("dismissal_kind"), *BOWLER_DISMISSALS)


def is_dismissal() -> Column:
    """Check whether a player was dismissed, excluding retired hurt."""
    return F.col("player_dismissed").isNotNull() & ~F.col("dismissal_kind").eqNullSafe(
        "retired hurt"
    )


def runs_conceded() -> Column:
    """Return the runs charged to the bowler for a delivery."""
    uncharged_extras = F.when(
        F.col("extras_type").isin(*EXTRAS_NOT_CHARGED_TO_BOWLER), F.col("extra_runs")
    ).otherwise(0)
    return F.col("total_runs").cast("bigint") - uncharged_extras


def has_negative_runs() -> Column:
    """Check whether any run column of the delivery is negative."""
    return F.least(*RUN_COLUMNS) < 0


def has_wrong_total() -> Column:
    """Check whether `total_runs` differs from the sum of `batsman_runs` and `extra_runs`."""
    return F.col("total_runs") != F.col("batsman_runs").cast("bigint") + F.col(
        "extra_runs"
    )


def boundary_runs() -> Column:
    """Compute boundary runs from the `fours` and `sixes` columns."""
    return 4 * F.col("fours") + 6 * F.col("sixes")


def is_decided() -> Column:
    """Check whether the match was won by runs or wickets. A tie is undecided even if a super over produced a winner."""
    return is_one_of(F.col("result"), *DECIDED_RESULTS)


def match_stage() -> Column:
    """Map `match_type` to League, Playoffs or Final, or to null if the type is unrecognized."""
    match_type = F.col("match_type")
    return F.when(match_type.isin("League", "Final"), match_type).when(
        match_type.isin(*PLAYOFF_MATCH_TYPES), "Playoffs"
    )
