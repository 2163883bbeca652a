"""Team squads and fielding statistics, built from deliveries. The summary tables do not map players to teams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions import cricket
from creaseline.functions.aggregates import total
from creaseline.functions.logic import is_one_of
from creaseline.operators.reshape import union_by_name
from creaseline.plans.summaries import player_season_totals

# Dismissal kinds credited to a fielder, keyed by output column.
FIELDING_CREDITS = {
    "catches": ["caught", "caught and bowled"],
    "stumpings": ["stumped"],
    "run_outs": ["run out"],
}


def team_squads(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return batting and bowling totals per season, standardized team and player.

    `foreign_matches` counts the row's matches in which the team did not play. Those deliveries are mislabelled, so a
    row with only foreign matches is not evidence that the player belongs to the team.
    """
    group_cols = ["match_id", "team", "player"]
    batting = (
        deliveries.withColumnsRenamed(
            {"batting_team_standard": "team", "batter": "player"}
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("batsman_runs").alias("runs"),
            F.count_if(cricket.is_ball_faced()).alias("balls_faced"),
        )
    )
    bowling = (
        deliveries.withColumnsRenamed(
            {"bowling_team_standard": "team", "bowler": "player"}
        )
        .groupBy(*group_cols)
        .agg(
            F.count_if(cricket.is_legal_ball()).alias("legal_balls"),
            F.sum(cricket.runs_conceded()).alias("runs_conceded"),
            F.count_if(cricket.is_bowler_wicket()).alias("wickets"),
        )
    )
    role_totals = union_by_name([batting, bowling]).filter(F.isnotnull("player"))
    sum_exprs = [
        total(name).alias(name)
        for name in role_totals.columns
        if name not in group_cols
    ]
    player_match_totals = (
        role_totals.groupBy(*group_cols).agg(*sum_exprs).join(matches, "match_id")
    )
    is_team_mismatch = ~is_one_of(
        F.col("team"), F.col("team1_standard"), F.col("team2_standard")
    )
    return player_match_totals.groupBy(
        F.col("season_standard").alias("season"), "team", "player"
    ).agg(
        F.count("*").alias("matches"),
        *sum_exprs,
        F.count_if(is_team_mismatch).alias("foreign_matches")
    )


def fielding_summary(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count catches, stumpings and run outs per season and fielder. Caught and bowled is credited to the bowler."""
    dismissal_kind = F.col("dismissal_kind")
    dismissals = deliveries.filter(
        dismissal_kind.isin(
            [kind for kinds in FIELDING_CREDITS.values() for kind in kinds]
        )
    )
    fielder = F.when(dismissal_kind == "caught and bowled", F.col("bowler")).otherwise(
        F.col("fielder")
    )
    agg_exprs = {
        name: F.count_if(dismissal_kind.isin(kinds))
        for name, kinds in FIELDING_CREDITS.items()
    }
    agg_exprs["dismissals"] = F.count("*")
    return player_season_totals(
        matches, dismissals.withColumn("fielder", fielder), "fielder", agg_exprs
    ).drop("matches")
