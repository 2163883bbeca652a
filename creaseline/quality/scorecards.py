"""Validate match records and innings completeness against ball-by-ball data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions import cricket
from creaseline.plans.summaries import first_innings_scores
from creaseline.schemas import INNINGS_KEY


def reconcile_chase_targets(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare each recorded target with the first-innings total plus one. Rain-affected matches are excluded."""
    eligible_matches = matches.filter(F.isnotnull("target_runs") & F.isnull("method"))
    difference = F.col("target_runs") - F.col("first_innings_runs") - 1
    return eligible_matches.join(first_innings_scores(deliveries), "match_id").select(
        "match_id",
        F.col("season_standard").alias("season"),
        "target_runs",
        "first_innings_runs",
        difference.alias("difference"),
        (difference == 0).alias("agrees"),
    )


def reconcile_results(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare each recorded result and margin with the values recomputed from the deliveries of both innings.

    Excludes matches with no result, and rain-affected matches because their margin is based on a revised target.
    """
    inning = F.col("inning")
    scores = deliveries.groupBy("match_id").agg(
        F.sum(F.when(inning == 1, F.col("total_runs"))).alias("first_innings_runs"),
        F.sum(F.when(inning == 2, F.col("total_runs"))).alias("chase_runs"),
        F.sum(F.when(inning == 2, F.col("is_wicket"))).alias("chase_wickets"),
    )
    run_diff = F.col("first_innings_runs") - F.col("chase_runs")
    expected_result = (
        F.when(run_diff > 0, "runs").when(run_diff < 0, "wickets").otherwise("tie")
    )
    expected_margin = F.when(run_diff > 0, run_diff).when(
        run_diff < 0, cricket.WICKETS_PER_INNINGS - F.col("chase_wickets")
    )
    eligible_matches = matches.filter(
        (F.col("result") != "no result") & F.isnull("method")
    )
    return eligible_matches.join(scores.dropna(), "match_id").select(
        *scores.columns,
        "result",
        "result_margin",
        expected_result.alias("replayed_result"),
        expected_margin.alias("replayed_margin"),
        (
            (F.col("result") == expected_result)
            & F.col("result_margin").eqNullSafe(expected_margin)
        ).alias("agrees"),
    )


def irregular_overs(deliveries: DataFrame) -> DataFrame:
    """Return overs that do not have six legal balls or that follow a gap, suggesting missing or duplicate deliveries.

    An innings can end on any ball, so its last over may be short.
    """
    over = F.col("over").cast("bigint")
    legal_balls = F.col("legal_balls")
    overs = deliveries.groupBy(*INNINGS_KEY, "over").agg(
        F.count_if(cricket.is_legal_ball()).alias("legal_balls")
    )
    innings_window = Window.partitionBy(*INNINGS_KEY).orderBy("over")
    annotated_overs = overs.withColumns(
        {
            "overs_missing_before": F.greatest(
                over - F.lag(over, default=-1).over(innings_window) - 1, F.lit(0)
            ),
            "ends_innings": F.lead(over).over(innings_window).isNull(),
        }
    )
    is_short = (legal_balls < cricket.BALLS_PER_OVER) & ~F.col("ends_innings")
    return annotated_overs.filter(
        is_short
        | (legal_balls > cricket.BALLS_PER_OVER)
        | (F.col("overs_missing_before") > 0)
    )
