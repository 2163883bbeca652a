"""Approximate per-season statistics from fixed-size sketches, for data too large to count or sort exactly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.exploration.profiling import SKETCH_PRECISION, hash_columns
from creaseline.plans.selections import explode_selections
from creaseline.plans.summaries import match_seasons
from creaseline.schemas import DELIVERY_PLAYER_COLUMNS

SCORE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}

# The rank error of an approximate quantile is at most the number of scores divided by this value.
QUANTILE_ACCURACY = 2_000


def players_by_season(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Estimate the distinct player count per season and cumulatively through each season."""
    delivery_players = deliveries.select(
        "match_id", F.explode(F.array(*DELIVERY_PLAYER_COLUMNS)).alias("player")
    )
    match_players = (
        delivery_players.filter(F.isnotnull("player"))
        .distinct()
        .join(match_seasons(matches), "match_id")
    )
    # Add a row for every match, even without an award, so that seasons with no deliveries are included.
    players = match_players.select("season", "player").union(
        matches.select("season_standard", "player_of_match")
    )
    sketches = players.groupBy("season").agg(
        F.hll_sketch_agg(hash_columns("player"), SKETCH_PRECISION).alias("sketch")
    )
    # An unpartitioned window is safe here: there is only one small sketch per season.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("season"))
    return sketches.select(
        "season",
        F.hll_sketch_estimate("sketch").alias("season_players"),
        F.hll_sketch_estimate(cumulative_sketch).alias("players_to_date"),
    )


def batting_score_quantiles(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Estimate quantiles of batters' single-innings scores, overall and by season."""
    batter_innings = deliveries.filter(F.isnotnull("batter")).groupBy(
        "match_id", "inning", "batter"
    )
    scores = batter_innings.agg(F.sum("batsman_runs").alias("score")).join(
        match_seasons(matches), "match_id"
    )
    quantiles = F.percentile_approx(
        "score", list(SCORE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        explode_selections(scores)
        .groupBy("selection")
        .agg(
            F.count("*").alias("score_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(SCORE_QUANTILES)
            ],
        )
    )
