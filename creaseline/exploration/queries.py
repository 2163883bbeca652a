"""Query entry points for exploratory analysis of an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.exploration import estimates, labels, overview, profiling
from creaseline.functions.cricket import DECIDED_RESULTS
from creaseline.operators.distributions import histogram
from creaseline.plans.layers import RAW_TABLE_NAMES, Archive
from creaseline.schemas import BALL_KEY, RUN_COLUMNS
from creaseline.sources.inputs import InputFolder

MARGIN_BINS = 20
MATCH_MEASURES = ["result_margin", "target_runs", "target_overs"]
DELIVERY_MEASURES = ["inning", "over", "ball", *RUN_COLUMNS, "is_wicket"]


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    inputs = InputFolder(spark, data_dir)
    return {name: inputs.table(name) for name in RAW_TABLE_NAMES}


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null statistics and distinct count of each raw column."""
    return profiling.profile_columns(_raw_tables(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw columns that contain nulls, ordered by descending null count within each table."""
    return profiling.missing_values(_raw_tables(spark, data_dir))


def summary_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count, null count and column names of the five summary tables."""
    return profiling.table_shapes(
        Archive(spark, data_dir).with_shared_innings().tables()
    )


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, dispersion and exact quartiles for each numeric measure and for winning margins by result type."""
    archive = Archive(spark, data_dir)
    margins = {
        f"margin_by_{unit}": F.when(F.col("result") == unit, F.col("result_margin"))
        for unit in DECIDED_RESULTS
    }
    return profiling.describe_measures(
        [
            (
                archive.raw_matches,
                {name: F.col(name) for name in MATCH_MEASURES} | margins,
            ),
            (archive.raw_deliveries, {name: F.col(name) for name in DELIVERY_MEASURES}),
        ]
    )


def margin_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group winning margins into twenty equal-width bins, separately for wins by runs and by wickets."""
    bins = histogram(
        Archive(spark, data_dir).raw_matches,
        "result",
        DECIDED_RESULTS,
        "result_margin",
        MARGIN_BINS,
    )
    return bins.withColumnRenamed("row_count", "matches")


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw data: matches, teams, players by role, scoring totals and semantically meaningful nulls."""
    return overview.dataset_overview(**_raw_tables(spark, data_dir))


def label_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw value frequencies for categories, venues, cities and venues with a missing city."""
    return overview.label_frequencies(**_raw_tables(spark, data_dir))


def season_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw season label with its standardized form, date range and observed calendar years."""
    return overview.season_calendar(Archive(spark, data_dir).dated_matches)


def season_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate matches, runs, extras and bowler wickets by raw season label."""
    return overview.season_scoring(**_raw_tables(spark, data_dir))


def raw_team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate matches, wins, runs and wickets by raw team name, before aliases are applied."""
    return overview.raw_team_records(**_raw_tables(spark, data_dir))


def extras_dismissal_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries by extras type and dismissal kind."""
    return overview.extras_dismissal_crosstab(Archive(spark, data_dir).raw_deliveries)


def aligned_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the top fifteen run scorers, wicket takers and award winners into one row per player."""
    return overview.aligned_leaderboards(**_raw_tables(spark, data_dir))


def super_over_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches flagged as having a super over, with their recorded super over innings and runs."""
    return overview.super_over_matches(**_raw_tables(spark, data_dir))


def exploration_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top season, venue, team or player for each key metric in the raw tables."""
    return overview.exploration_findings(**_raw_tables(spark, data_dir))


def alias_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values changed by each alias and city-fill rule."""
    archive = Archive(spark, data_dir)
    return labels.alias_impact(
        archive.raw_matches, archive.raw_deliveries, archive.rules
    )


def player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player names that differ only in case, periods or whitespace."""
    return labels.player_name_variants(**_raw_tables(spark, data_dir))


def venue_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group venue labels that are transitively linked by aliases or spelling variants."""
    inputs = InputFolder(spark, data_dir)
    return labels.venue_alias_groups(
        inputs.table("raw_matches"), inputs.table("venue_aliases")
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each delivery column and of the composite ball key."""
    return profiling.estimate_cardinality(
        Archive(spark, data_dir).raw_deliveries, {"ball_key": BALL_KEY}
    )


def approx_players_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct player count per season and cumulatively through each season."""
    archive = Archive(spark, data_dir)
    return estimates.players_by_season(archive.dated_matches, archive.raw_deliveries)


def approx_batting_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of batters' single-innings scores, overall and by season."""
    archive = Archive(spark, data_dir)
    return estimates.batting_score_quantiles(
        archive.dated_matches, archive.raw_deliveries
    )
