"""Views that roll up season summaries into careers, recomputing rates from the totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions import cricket
from creaseline.functions.rates import Rate, rounded_ratio

TEAM_RESULT_TOTALS = [
    "matches_played",
    "decided_matches",
    "wins",
    "losses",
    "ties",
    "no_results",
]
TEAM_TOSS_TOTALS = ["toss_wins", "toss_decided_matches", "toss_match_wins"]
BATTING_TOTALS = [
    "runs",
    "balls_faced",
    "fours",
    "sixes",
    "boundary_runs",
    "dot_balls",
    "dismissals",
]
BOWLING_TOTALS = [
    "legal_balls",
    "runs_conceded",
    "wickets",
    "dot_balls",
    "wides",
    "no_balls",
]

TOSS_WINNER_WIN_RATE = Rate("toss_winner_match_wins", "eligible_matches", 100)


def _roll_up(
    seasons: DataFrame,
    entity_col: str,
    sum_cols: Sequence[str],
    rates: Mapping[str, Rate],
) -> DataFrame:
    totals = seasons.groupBy(entity_col).agg(
        F.count("*").alias("seasons_played"),
        *[F.sum(name).alias(name) for name in sum_cols],
    )
    careers = totals.withColumnRenamed("matches", "season_match_appearances")
    return careers.withColumns({name: rate.rounded() for name, rate in rates.items()})


def team_records(team_results: DataFrame) -> DataFrame:
    """Aggregate each team's match and toss results across seasons. Requires no delivery data."""
    return _roll_up(
        team_results, "team", TEAM_RESULT_TOTALS + TEAM_TOSS_TOTALS, cricket.TEAM_RATES
    )


def team_career(team_seasons: DataFrame) -> DataFrame:
    """Aggregate season summaries to one row per team."""
    score_cols = ["total_runs_scored", "total_runs_conceded", "total_wickets_taken"]
    return _roll_up(
        team_seasons,
        "team",
        TEAM_RESULT_TOTALS + score_cols + TEAM_TOSS_TOTALS,
        cricket.TEAM_RATES,
    ).select(
        "team",
        "seasons_played",
        *TEAM_RESULT_TOTALS,
        "win_percentage",
        *score_cols,
        *TEAM_TOSS_TOTALS,
        "toss_to_match_win_percentage",
    )


def batting_career(batting_seasons: DataFrame) -> DataFrame:
    """Aggregate season summaries to one row per batter."""
    return _roll_up(
        batting_seasons, "batter", ["matches", *BATTING_TOTALS], cricket.BATTING_RATES
    )


def bowling_career(bowling_seasons: DataFrame) -> DataFrame:
    """Aggregate season summaries to one row per bowler."""
    overs = rounded_ratio(F.col("legal_balls"), F.lit(cricket.BALLS_PER_OVER)).alias(
        "overs_bowled"
    )
    return _roll_up(
        bowling_seasons, "bowler", ["matches", *BOWLING_TOTALS], cricket.BOWLING_RATES
    ).select(
        "bowler",
        "seasons_played",
        "season_match_appearances",
        "legal_balls",
        overs,
        "runs_conceded",
        "wickets",
        "economy_rate",
        "dot_balls",
        "dot_ball_percentage",
        "wides",
        "no_balls",
    )


def toss_conversion(matches: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the count and percentage of matches won by the toss winner in each group."""
    counts = matches.groupBy(*group_cols).agg(
        F.count("match_id").alias("eligible_matches"),
        F.count_if("toss_winner_is_match_winner").alias("toss_winner_match_wins"),
    )
    return counts.withColumn(
        "toss_winner_match_win_percentage", TOSS_WINNER_WIN_RATE.rounded()
    )


def toss_by_season(outcomes: DataFrame) -> DataFrame:
    """Compute `toss_conversion` over the decided matches of each season."""
    return toss_conversion(
        outcomes.filter(cricket.is_decided()).withColumnRenamed(
            "season_label", "season"
        ),
        "season",
    )
