"""A common interface to a dataset's tables, whether computed from raw inputs or read from a store."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.plans import careers, cleaning, summaries
from creaseline.schemas import CLEAN_TABLES, INNINGS_KEY, SUMMARY_TABLES
from creaseline.sources.inputs import InputFolder
from creaseline.sources.store import Release
from creaseline.sources.workspace import materialize

RAW_TABLE_NAMES = ("raw_matches", "raw_deliveries")
VIEW_NAMES = [
    "v_team_overall",
    "v_batting_career",
    "v_bowling_career",
    "v_toss_by_season",
]


@dataclass(frozen=True)
class CleanLayer:
    """The two clean tables and their source paths."""

    matches: DataFrame
    deliveries: DataFrame
    locations: list[str]

    @classmethod
    def stored_in(cls, release: Release) -> "CleanLayer":
        """Load the clean tables from a release."""
        locations = [
            location for name in CLEAN_TABLES for location in release.locations(name)
        ]
        return cls(
            release.read("matches_clean"), release.read("deliveries_clean"), locations
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return both tables, keyed by stored table name."""
        return {"matches_clean": self.matches, "deliveries_clean": self.deliveries}


class Summaries:
    """The five summary tables and their derived views, used by analyses and dashboards.

    `match_outcomes` and `team_results` guarantee only the columns of `match_summary` and `team_season_summary` derived
    from the match table, and `match_seasons` only `match_id` and `season`. Queries limited to these never read the
    deliveries. `innings_totals` and `team_batting` guarantee only the additive columns of `innings_summary`, by match
    and inning and by batting team respectively, and are cheaper to compute from raw deliveries.
    """

    match_summary: DataFrame
    innings_summary: DataFrame
    team_season_summary: DataFrame
    batting_summary: DataFrame
    bowling_summary: DataFrame
    match_outcomes: DataFrame
    match_seasons: DataFrame
    team_results: DataFrame
    innings_totals: DataFrame
    team_batting: DataFrame

    @cached_property
    def team_records(self) -> DataFrame:
        """Each team's match and toss results across all seasons."""
        return careers.team_records(self.team_results)

    @cached_property
    def team_career(self) -> DataFrame:
        """Each team's results, tosses, runs and wickets across all seasons."""
        return careers.team_career(self.team_season_summary)

    @cached_property
    def batting_career(self) -> DataFrame:
        """Each batter's statistics across all seasons."""
        return careers.batting_career(self.batting_summary)

    @cached_property
    def bowling_career(self) -> DataFrame:
        """Each bowler's statistics across all seasons."""
        return careers.bowling_career(self.bowling_summary)

    @cached_property
    def toss_by_season(self) -> DataFrame:
        """The toss winner's win rate in decided matches, by season."""
        return careers.toss_by_season(self.match_outcomes)

    def with_shared_innings(self) -> "Summaries":
        """Return equivalent summaries for queries that read the innings data more than once. No-op by default."""
        return self

    def with_shared_team_totals(self) -> "Summaries":
        """Return equivalent summaries for queries using `team_season_summary` and `team_batting` runs and balls."""
        return self

    def tables(self) -> dict[str, DataFrame]:
        """Return the five summary tables, keyed by stored table name."""
        return {name: getattr(self, name) for name in SUMMARY_TABLES}

    def views(self) -> dict[str, DataFrame]:
        """Return the four views, keyed by their names in the published database."""
        dfs = [
            self.team_career,
            self.batting_career,
            self.bowling_career,
            self.toss_by_season,
        ]
        return dict(zip(VIEW_NAMES, dfs, strict=True))


class SummaryTables(Summaries):
    """Summaries backed by precomputed tables."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self.match_summary = self.match_outcomes = tables["match_summary"]
        self.innings_summary = self.innings_totals = self.team_batting = tables[
            "innings_summary"
        ]
        self.team_season_summary = self.team_results = tables["team_season_summary"]
        self.batting_summary = tables["batting_summary"]
        self.bowling_summary = tables["bowling_summary"]

    @cached_property
    def match_seasons(self) -> DataFrame:
        """The season of each match."""
        return self.match_summary.select("match_id", "season_label").toDF(
            "match_id", "season"
        )

    @classmethod
    def stored_in(cls, release: Release) -> "SummaryTables":
        """Load the summary tables from a release."""
        return cls({name: release.read(name) for name in SUMMARY_TABLES})


class Archive(Summaries):
    """Lazy query plans for every layer, built from an input folder. Tables are loaded on first access."""

    def __init__(self, spark: SparkSession, data_dir: str | InputFolder):
        self.spark = spark
        self.inputs = (
            data_dir
            if isinstance(data_dir, InputFolder)
            else InputFolder(spark, data_dir)
        )
        self.rules = cleaning.CleaningRules(self.inputs)

    @cached_property
    def raw_matches(self) -> DataFrame:
        """The raw match table, with one row per match."""
        return self.inputs.table("raw_matches")

    @cached_property
    def raw_deliveries(self) -> DataFrame:
        """The raw delivery table, with one row per recorded delivery."""
        return self.inputs.table("raw_deliveries")

    @cached_property
    def dated_matches(self) -> DataFrame:
        """Matches with only the key, season and date standardized."""
        return cleaning.standardize_calendar(self.raw_matches)

    @cached_property
    def fixtures(self) -> DataFrame:
        """Matches cleaned except for venue and city."""
        return cleaning.standardize_teams(self.dated_matches, self.rules)

    @cached_property
    def clean_matches(self) -> DataFrame:
        """The clean match table."""
        return cleaning.clean_matches(self.raw_matches, self.rules)

    @cached_property
    def clean_deliveries(self) -> DataFrame:
        """The clean delivery table."""
        return cleaning.clean_deliveries(self.raw_deliveries, self.rules)

    @cached_property
    def clean_layer(self) -> CleanLayer:
        """Both clean tables, with the source paths of the raw and rule tables."""
        names = (*RAW_TABLE_NAMES, *cleaning.RULE_TABLES.values())
        locations = [
            location for name in names for location in self.inputs.locations(name)
        ]
        return CleanLayer(self.clean_matches, self.clean_deliveries, locations)

    @cached_property
    def match_seasons(self) -> DataFrame:
        """The season of each match."""
        return summaries.match_seasons(self.dated_matches)

    @cached_property
    def match_outcomes(self) -> DataFrame:
        """One row per match, without venue, city and scoring totals."""
        return summaries.match_outcomes(self.fixtures.drop("venue", "city"))

    @cached_property
    def team_results(self) -> DataFrame:
        """One row per season and team, without runs and wickets."""
        return summaries.team_results(self.match_outcomes)

    @cached_property
    def innings_totals(self) -> DataFrame:
        """Scoring totals per innings, without season and teams."""
        return summaries.scoring_totals(self.raw_deliveries, *INNINGS_KEY)

    @cached_property
    def team_batting(self) -> DataFrame:
        """Scoring totals per standardized batting team."""
        return summaries.scoring_totals(
            self.clean_deliveries, F.col("batting_team_standard").alias("batting_team")
        )

    @cached_property
    def match_summary(self) -> DataFrame:
        """One row per match."""
        return summaries.match_summary(self.clean_matches, self.innings_totals)

    @cached_property
    def innings_summary(self) -> DataFrame:
        """One row per innings."""
        return summaries.innings_summary(self.dated_matches, self.clean_deliveries)

    @cached_property
    def team_season_summary(self) -> DataFrame:
        """One row per season and team."""
        return summaries.team_season_summary(self.fixtures, self.innings_summary)

    @cached_property
    def batting_summary(self) -> DataFrame:
        """One row per season and batter. Uses raw deliveries because no team names are needed."""
        return summaries.batting_summary(self.dated_matches, self.raw_deliveries)

    @cached_property
    def bowling_summary(self) -> DataFrame:
        """One row per season and bowler. Uses raw deliveries because no team names are needed."""
        return summaries.bowling_summary(self.dated_matches, self.raw_deliveries)

    def with_shared_innings(self) -> "Archive":
        """Return an archive with the innings summary eagerly materialized to avoid rescanning the deliveries."""
        archive = Archive(self.spark, self.inputs)
        archive.rules = self.rules
        archive.innings_summary = archive.innings_totals = archive.team_batting = (
            materialize(self.innings_summary)
        )
        return archive

    def with_shared_team_totals(self) -> "Archive":
        """Return an archive with totals by season and team pair eagerly materialized in one scan of the deliveries."""
        archive = Archive(self.spark, self.inputs)
        archive.rules = self.rules
        sums = [
            F.sum(name).alias(name)
            for name in ("total_runs", "legal_balls", "bowler_wickets")
        ]
        matchup_totals = self.innings_summary.groupBy(
            "season", "batting_team", "bowling_team"
        ).agg(*sums)
        archive.team_batting = materialize(matchup_totals)
        archive.team_season_summary = summaries.team_season_summary(
            self.fixtures, archive.team_batting
        )
        return archive
