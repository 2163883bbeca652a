"""Batting and bowling dashboard datasets: KPI cards, leaderboard charts, and data for detail views and scatter plots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.analysis.thresholds import DEFAULTS, Thresholds
from creaseline.functions import cricket
from creaseline.functions.aggregates import label_of_largest
from creaseline.operators.leaderboards import LeaderboardSpec, build_leaderboards
from creaseline.operators.ranking import descending_score, ascending_score
from creaseline.plans.careers import BATTING_TOTALS, BOWLING_TOTALS
from creaseline.plans.layers import Summaries
from creaseline.plans.selections import (
    ALL_SEASONS,
    available_selections,
    totals_by_selection,
)


def _meets_min_balls(
    balls_column: str, career_minimum: int, season_minimum: int
) -> Column:
    return F.col(balls_column) >= F.when(
        F.col("selection") == ALL_SEASONS, career_minimum
    ).otherwise(season_minimum)


def batter_details_by_selection(
    tables: Summaries, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return totals and weighted rates per batter and season selection. Rate charts should filter on `qualified`."""
    batters = totals_by_selection(
        tables.batting_summary, "batter", ["matches", *BATTING_TOTALS]
    )
    rates = {name: rate.exact() for name, rate in cricket.BATTING_RATES.items()}
    qualified = _meets_min_balls(
        "balls_faced", limits.min_balls_faced, limits.min_season_balls_faced
    )
    return batters.withColumns(rates | {"qualified": qualified})


def bowler_details_by_selection(
    tables: Summaries, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return totals and weighted rates per bowler and season selection. Rate charts should filter on `qualified`."""
    bowlers = totals_by_selection(
        tables.bowling_summary, "bowler", ["matches", *BOWLING_TOTALS]
    )
    rates = {name: rate.exact() for name, rate in cricket.BOWLING_RATES.items()}
    qualified = _meets_min_balls(
        "legal_balls", limits.min_legal_balls, limits.min_season_legal_balls
    )
    return bowlers.withColumns(rates | {"qualified": qualified})


def player_kpi_cards(tables: Summaries) -> DataFrame:
    """Return totals, weighted rates and top players for each season selection."""
    batter, bowler = F.col("batter"), F.col("bowler")
    batting_kpis = (
        batter_details_by_selection(tables)
        .groupBy("selection")
        .agg(
            F.sum("runs").alias("total_runs"),
            cricket.STRIKE_RATE.weighted().alias("strike_rate"),
            label_of_largest(batter, F.col("runs")).alias("top_run_scorer"),
            label_of_largest(batter, F.col("sixes")).alias("most_sixes"),
        )
    )
    bowling_kpis = (
        bowler_details_by_selection(tables)
        .groupBy("selection")
        .agg(
            F.sum("wickets").alias("total_wickets"),
            cricket.ECONOMY_RATE.weighted().alias("economy_rate"),
            label_of_largest(bowler, F.col("wickets")).alias("top_wicket_taker"),
            label_of_largest(bowler, F.col("legal_balls")).alias("most_legal_balls"),
        )
    )
    cards = (
        available_selections(tables.match_seasons)
        .join(batting_kpis, "selection", "left")
        .join(bowling_kpis, "selection", "left")
    )
    return cards.fillna(0, ["total_runs", "total_wickets"])


def _build_leaderboards(
    players: DataFrame, player_column: str, specs: dict[str, LeaderboardSpec]
) -> DataFrame:
    """Build leaderboards per selection. Each key in `specs` names the ranked column, which is returned as `amount`."""
    amount = F.coalesce(
        *[F.when(F.col("board") == name, F.col(name).cast("double")) for name in specs]
    )
    return build_leaderboards(
        players, player_column, specs, within=["selection"]
    ).select(
        "selection",
        F.col("board").alias("chart"),
        "place",
        F.col(player_column).alias("player"),
        amount.alias("amount"),
    )


def player_charts_by_selection(
    tables: Summaries, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return ranked bar chart data per season selection. Only rate charts are restricted to qualified players."""
    length = limits.leaderboard_length
    qualified = F.col("qualified")
    batting_specs = {
        name: LeaderboardSpec([descending_score(name)], length=length)
        for name in ("runs", "fours", "sixes")
    }
    batting_specs["strike_rate"] = LeaderboardSpec(
        [descending_score("strike_rate")], qualified, length
    )
    bowling_specs = {
        "wickets": LeaderboardSpec([descending_score("wickets")], length=length),
        "economy_rate": LeaderboardSpec(
            [ascending_score("economy_rate")],
            qualified & F.isnotnull("economy_rate"),
            length,
        ),
    }
    batting_charts = _build_leaderboards(
        batter_details_by_selection(tables, limits), "batter", batting_specs
    )
    return batting_charts.union(
        _build_leaderboards(
            bowler_details_by_selection(tables, limits), "bowler", bowling_specs
        )
    )
