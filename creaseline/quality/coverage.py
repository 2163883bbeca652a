"""Metrics on the clean tables for comparison against a dataset-specific baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.aggregates import total
from creaseline.functions.cricket import BALLS_PER_OVER, DECIDED_RESULTS
from creaseline.operators.reshape import alias_columns
from creaseline.schemas import RUN_COLUMNS


def coverage_metrics(matches: DataFrame, deliveries: DataFrame) -> dict[str, object]:
    """Return row counts, date range, distinct counts, results, tosses and scoring totals, keyed by metric name."""
    result = F.col("result")
    extras_type = F.col("extras_type")
    match_aggs = {
        "matches": F.count("*"),
        "first_date": F.min("match_date"),
        "last_date": F.max("match_date"),
        "seasons": F.count_distinct("season_standard"),
        "venues": F.count_distinct("venue_standard"),
        "cities": F.count_distinct("city_standard"),
        "filled_cities": F.count_if(
            F.isnull("city_raw") & F.isnotnull("city_standard")
        ),
        **{f"won_by_{unit}": F.count_if(result == unit) for unit in DECIDED_RESULTS},
        "ties": F.count_if(result == "tie"),
        "no_results": F.count_if(result == "no result"),
        "super_over_matches": F.count_if(F.col("super_over") == "Y"),
        "matches_with_winner": F.count("winner_standard"),
        "toss_winner_wins": F.count_if(
            F.col("toss_winner_standard") == F.col("winner_standard")
        ),
    }
    delivery_aggs = {
        "deliveries": F.count("*"),
        "legal_balls": total("legal_ball"),
        "illegal_deliveries": F.count_if(~F.col("is_legal_delivery")),
        "wides": F.count_if(extras_type == "wides"),
        "no_balls": F.count_if(extras_type == "noballs"),
        "balls_above_six": F.count_if(F.col("ball") > BALLS_PER_OVER),
        **{name: total(name) for name in RUN_COLUMNS},
    }
    teams = matches.select(
        F.explode(F.array("team1_standard", "team2_standard")).alias("team")
    )
    metric_specs = [
        (matches, match_aggs),
        (teams, {"teams": F.count_distinct("team")}),
        (deliveries, delivery_aggs),
    ]
    metrics = {}
    for df, aggregates in metric_specs:
        metrics |= df.agg(*alias_columns(aggregates)).first().asDict()
    return metrics
