"""Query entry points that run analyses on an input directory with the default thresholds."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.analysis import play, scorecards, squads
from creaseline.plans.cleaning import standardize_venues
from creaseline.plans.layers import Archive


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return head-to-head statistics for each batter-bowler pair."""
    return play.batter_bowler_matchups(Archive(spark, data_dir).raw_deliveries)


def innings_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running score, run rate and runs needed in a chase for each over of each innings."""
    archive = Archive(spark, data_dir)
    return play.innings_progress(archive.dated_matches, archive.raw_deliveries)


def batting_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players, runs and legal balls of each partnership."""
    return play.batting_partnerships(Archive(spark, data_dir).raw_deliveries)


def venue_scoring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-innings score statistics and the chase win percentage for each venue."""
    archive = Archive(spark, data_dir)
    return play.venue_scoring_profile(
        standardize_venues(archive.dated_matches, archive.rules), archive.raw_deliveries
    )


def team_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players who batted or bowled for each team and season, with their runs, balls and wickets."""
    archive = Archive(spark, data_dir)
    return squads.team_squads(archive.fixtures, archive.clean_deliveries)


def fielding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catches, stumpings and run outs per season and fielder."""
    archive = Archive(spark, data_dir)
    return squads.fielding_summary(archive.dated_matches, archive.raw_deliveries)


def match_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting order, scores, dismissals and bowling figures for each innings."""
    return scorecards.match_scorecards(Archive(spark, data_dir).raw_deliveries)
