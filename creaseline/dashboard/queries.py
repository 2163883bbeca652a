"""Query entry points that build dashboard datasets from an input directory."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.dashboard import matches, players, teams
from creaseline.plans.cleaning import standardize_venues
from creaseline.plans.layers import Archive
from creaseline.plans.summaries import match_outcomes, with_match_totals
from creaseline.sources.outputs import OutputStores


def dashboard_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the KPI cards for each season selection, overwriting the previous extract."""
    cards = matches.dashboard_kpis(Archive(spark, data_dir))
    return OutputStores(spark, output_dir).extracts.replace("dashboard_kpis", cards)


def dashboard_rankings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish wins by team and the top ten batters and bowlers, overwriting the previous extract."""
    rankings = matches.dashboard_rankings(Archive(spark, data_dir))
    return OutputStores(spark, output_dir).extracts.replace(
        "dashboard_rankings", rankings
    )


def match_context_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match totals and results for each combination of the season, team, venue and stage filters."""
    archive = Archive(spark, data_dir)
    outcomes = match_outcomes(standardize_venues(archive.fixtures, archive.rules))
    return matches.match_context_totals(
        with_match_totals(outcomes, archive.innings_totals)
    )


def toss_outcome_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decided matches by toss decision and whether the toss winner won, for each season selection."""
    return matches.toss_outcome_split(Archive(spark, data_dir))


def match_mix_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches by result, by toss decision and by stage for each season selection."""
    return matches.match_mix_by_selection(Archive(spark, data_dir))


def team_rates_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted team rates for each combination of the season and team filters."""
    return teams.team_rates_by_selection(Archive(spark, data_dir))


def team_metric_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all teams by each of four metrics per season selection."""
    return teams.team_metric_ranking(Archive(spark, data_dir))


def team_charts_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by win, toss win and toss-to-match win percentage for each season selection."""
    return teams.team_charts_by_selection(Archive(spark, data_dir))


def player_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting and bowling KPI cards for each season selection."""
    return players.player_kpi_cards(Archive(spark, data_dir))


def player_charts_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top players by runs, boundaries, strike rate, wickets and economy for each season selection."""
    return players.player_charts_by_selection(Archive(spark, data_dir))


def batter_details_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and weighted rates per batter and season selection."""
    return players.batter_details_by_selection(Archive(spark, data_dir))


def bowler_details_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and weighted rates per bowler and season selection."""
    return players.bowler_details_by_selection(Archive(spark, data_dir))
