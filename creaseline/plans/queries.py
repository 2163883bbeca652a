"""Entry points for building summary tables and career views from an input folder."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.plans.layers import Archive


def innings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs, wickets, boundaries and run rate per innings."""
    return Archive(spark, data_dir).innings_summary


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome features and scoring totals per match."""
    return Archive(spark, data_dir).match_summary


def team_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results, tosses, runs and wickets per season and team."""
    return Archive(spark, data_dir).team_season_summary


def batting_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs, balls, boundaries, dismissals and rates per season and batter."""
    return Archive(spark, data_dir).batting_summary


def bowling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balls, runs, wickets and rates per season and bowler."""
    return Archive(spark, data_dir).bowling_summary


def team_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's statistics across all seasons."""
    return Archive(spark, data_dir).team_career


def batting_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's statistics across all seasons."""
    return Archive(spark, data_dir).batting_career


def bowling_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bowler's statistics across all seasons."""
    return Archive(spark, data_dir).bowling_career
