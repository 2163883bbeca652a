"""Build the five summary tables.

The match table grows with the deliveries, so no plan here forces a broadcast join. Deliveries are pre-aggregated to
one row per match and innings or player, mostly map-side, before being joined to the matches.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline import schemas
from creaseline.functions import cricket
from creaseline.functions.logic import null_as_false
from creaseline.functions.rates import Rate
from creaseline.operators.reshape import explode_rows, alias_columns

INNINGS_TOTALS = [
    "recorded_deliveries",
    "legal_balls",
    "illegal_deliveries",
    "total_runs",
    "batsman_runs",
    "extra_runs",
    "wickets",
    "bowler_wickets",
    "fours",
    "sixes",
    "dot_balls",
]
TEAM_SCORING_TOTALS = [
    "total_runs_scored",
    "total_runs_conceded",
    "total_wickets_taken",
    "total_wickets_lost",
]

SUMMARY_RATES: dict[str, dict[str, Rate]] = {
    "match_summary": {},
    "innings_summary": {"run_rate": cricket.RUN_RATE},
    "team_season_summary": {
        **cricket.TEAM_RATES,
        "average_runs_scored": Rate("total_runs_scored", "matches_played"),
        "average_runs_conceded": Rate("total_runs_conceded", "matches_played"),
    },
    "batting_summary": cricket.BATTING_RATES,
    "bowling_summary": cricket.BOWLING_RATES,
}


def _finalize_summary(totals: DataFrame, table_name: str) -> DataFrame:
    rates = {name: rate.guarded() for name, rate in SUMMARY_RATES[table_name].items()}
    return totals.withColumns(rates).to(schemas.SUMMARY_TABLES[table_name])


def match_seasons(matches: DataFrame) -> DataFrame:
    """Select `match_id` and the standardized `season` from clean matches."""
    return matches.select("match_id", F.col("season_standard").alias("season"))


def scoring_totals(deliveries: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute `INNINGS_TOTALS` for each group of deliveries."""
    is_legal = cricket.is_legal_ball()
    aggregates = {
        "recorded_deliveries": F.count("*"),
        "legal_balls": F.count_if(is_legal),
        "illegal_deliveries": F.count("*") - F.count_if(is_legal),
        **{name: F.sum(name) for name in schemas.RUN_COLUMNS},
        "wickets": F.sum("is_wicket"),
        "bowler_wickets": F.count_if(cricket.is_bowler_wicket()),
        "fours": F.count_if(cricket.is_four()),
        "sixes": F.count_if(cricket.is_six()),
        "dot_balls": F.count_if(cricket.is_dot_ball()),
    }
    return deliveries.groupBy(*group_cols).agg(*alias_columns(aggregates))


def innings_summary(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Aggregate to one row per innings and team pair. Deliveries with no match record are kept with a null season."""
    team_cols = [
        F.col(f"{name}_standard").alias(name) for name in schemas.DELIVERY_TEAM_COLUMNS
    ]
    innings = scoring_totals(deliveries, *schemas.INNINGS_KEY, *team_cols)
    return _finalize_summary(
        innings.join(match_seasons(matches), "match_id", "left"), "innings_summary"
    )


def first_innings_scores(deliveries: DataFrame) -> DataFrame:
    """Compute `first_innings_runs` for each match with a recorded first innings."""
    first_innings = deliveries.filter(F.col("inning") == 1)
    return first_innings.groupBy("match_id").agg(
        F.sum("total_runs").alias("first_innings_runs")
    )


def match_outcomes(matches: DataFrame) -> DataFrame:
    """Apply the match summary's public column names and add outcome features. Requires no delivery data."""
    public_names = {
        "season_standard": "season_label",
        "winner_standard": "winning_team",
        **{
            f"{name}_standard": name
            for name in ("city", "venue", "team1", "team2", "toss_winner")
        },
    }
    winner = F.col("winning_team")
    team1 = F.col("team1")
    team2 = F.col("team2")
    decided = cricket.is_decided()
    return matches.withColumnsRenamed(public_names).withColumns(
        {
            "match_decided": winner.isNotNull(),
            "toss_winner_is_match_winner": F.when(
                winner.isNotNull(), winner.eqNullSafe(F.col("toss_winner"))
            ),
            "losing_team": F.when(
                decided, F.when(winner == team1, team2).when(winner == team2, team1)
            ),
            "win_margin_type": F.when(decided, F.col("result")),
            "match_stage": cricket.match_stage(),
        }
    )


def with_match_totals(outcomes: DataFrame, innings: DataFrame) -> DataFrame:
    """Add each match's innings count and scoring totals, which are null for a match without deliveries."""
    totals = innings.groupBy("match_id").agg(
        F.count_distinct("inning").alias("innings_count"),
        *[F.sum(name).alias(f"match_{name}") for name in INNINGS_TOTALS],
    )
    return outcomes.join(totals, "match_id", "left")


def match_summary(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Return one row per match, with outcome features and totals across its innings."""
    return with_match_totals(match_outcomes(matches), innings).to(schemas.MATCH_SUMMARY)


def team_appearances(outcomes: DataFrame) -> DataFrame:
    """Explode each match into two (`team`, `opponent`) rows with `decided`, `won` and `won_toss` flags.

    `is_repeat` flags the second row when a team is recorded as playing itself.
    """
    team1 = F.col("team1")
    team2 = F.col("team2")
    team = F.col("team")
    team_rows = explode_rows(
        [
            {"team": team1, "opponent": team2, "is_repeat": False},
            {"team": team2, "opponent": team1, "is_repeat": team1.eqNullSafe(team2)},
        ]
    )
    decided = cricket.is_decided()
    return outcomes.select("*", team_rows).withColumns(
        {
            "season": F.col("season_label"),
            "decided": decided,
            "won": decided & null_as_false(team == F.col("winning_team")),
            "won_toss": null_as_false(team == F.col("toss_winner")),
        }
    )


def team_results(outcomes: DataFrame) -> DataFrame:
    """Count match and toss results per season and team. Requires no delivery data."""
    decided = F.col("decided")
    won = F.col("won")
    won_toss = F.col("won_toss")
    result = F.col("result")
    conditions = {
        "matches_played": ~F.col("is_repeat"),
        "decided_matches": decided,
        "wins": won,
        "losses": decided & ~won,
        "ties": result == "tie",
        "no_results": result == "no result",
        "toss_wins": won_toss,
        "toss_decided_matches": won_toss & decided,
        "toss_match_wins": won_toss & won,
    }
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return team_appearances(outcomes).groupBy("season", "team").agg(*counts)


def team_season_summary(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Aggregate to one row per season and team. Wickets taken and lost include only those credited to bowlers."""
    is_batting = F.col("is_batting")
    runs = F.col("total_runs")
    wickets = F.col("bowler_wickets")
    team_rows = explode_rows(
        [
            {"team": F.col("batting_team"), "is_batting": True},
            {"team": F.col("bowling_team"), "is_batting": False},
        ]
    )
    team_totals = (
        innings.select("*", team_rows)
        .groupBy("season", "team")
        .agg(
            F.sum(F.when(is_batting, runs)).alias("total_runs_scored"),
            F.sum(F.when(~is_batting, runs)).alias("total_runs_conceded"),
            F.sum(F.when(~is_batting, wickets)).alias("total_wickets_taken"),
            F.sum(F.when(is_batting, wickets)).alias("total_wickets_lost"),
        )
    )
    seasons = team_results(match_outcomes(matches)).join(
        team_totals, ["season", "team"], "left"
    )
    return _finalize_summary(
        seasons.fillna(0, TEAM_SCORING_TOTALS), "team_season_summary"
    )


def player_season_totals(
    matches: DataFrame,
    deliveries: DataFrame,
    player_col: str,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Compute the match count (`matches`) and additive aggregates by season and `player_col`."""
    per_match = (
        deliveries.filter(F.isnotnull(player_col))
        .groupBy("match_id", player_col)
        .agg(*alias_columns(aggregates))
    )
    return (
        per_match.join(match_seasons(matches), "match_id")
        .groupBy("season", player_col)
        .agg(
            F.count("*").alias("matches"),
            *[F.sum(name).alias(name) for name in aggregates],
        )
    )


def batting_summary(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Aggregate to one row per season and batter. Dismissals count against the dismissed player, striker or not."""
    aggregates = {
        "runs": F.sum("batsman_runs"),
        "balls_faced": F.count_if(cricket.is_ball_faced()),
        "fours": F.count_if(cricket.is_four()),
        "sixes": F.count_if(cricket.is_six()),
        "dot_balls": F.count_if(cricket.is_dot_ball()),
    }
    dismissed = deliveries.filter(cricket.is_dismissal()).select(
        "match_id", F.col("player_dismissed").alias("batter")
    )
    dismissals = player_season_totals(
        matches, dismissed, "batter", {"dismissals": F.count("*")}
    ).drop("matches")
    # Both sides are already partitioned by the join key, and Spark eliminates the join when dismissals are unused.
    seasons = player_season_totals(matches, deliveries, "batter", aggregates).join(
        dismissals, ["season", "batter"], "left"
    )
    derived_cols = {
        "dismissals": F.coalesce("dismissals", F.lit(0)),
        "boundary_runs": cricket.boundary_runs(),
    }
    return _finalize_summary(seasons.withColumns(derived_cols), "batting_summary")


def bowling_summary(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Aggregate to one row per season and bowler, with the runs charged and wickets credited to the bowler."""
    aggregates = {
        "legal_balls": F.count_if(cricket.is_legal_ball()),
        "runs_conceded": F.sum(cricket.runs_conceded()),
        "wickets": F.count_if(cricket.is_bowler_wicket()),
        "dot_balls": F.count_if(cricket.is_dot_ball()),
        "wides": F.count_if(F.col("extras_type") == "wides"),
        "no_balls": F.count_if(F.col("extras_type") == "noballs"),
    }
    seasons = player_season_totals(matches, deliveries, "bowler", aggregates)
    overs = F.col("legal_balls") / cricket.BALLS_PER_OVER
    return _finalize_summary(
        seasons.withColumn("overs_bowled", overs), "bowling_summary"
    )
