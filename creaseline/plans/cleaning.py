"""Clean the raw tables. No rows are dropped, and raw values are preserved alongside standardized ones."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.cricket import is_legal_ball
from creaseline.functions.dates import season_start_year, valid_date
from creaseline.functions.text import trimmed
from creaseline.operators.lookup import Lookup
from creaseline.operators.reshape import union_by_name
from creaseline.schemas import (
    DELIVERIES_CLEAN,
    DELIVERY_TEAM_COLUMNS,
    MATCH_TEAM_COLUMNS,
    MATCHES_CLEAN,
)
from creaseline.sources.inputs import InputFolder

RULE_TABLES = {
    "team": "team_aliases",
    "venue": "venue_aliases",
    "city": "city_aliases",
    "city_fill": "venue_cities",
}


class CleaningRules:
    """Approved alias mappings and default cities from an input folder. Each table is loaded lazily."""

    def __init__(self, inputs: InputFolder):
        self._inputs = inputs

    @cached_property
    def team_aliases(self) -> Lookup:
        """Lookup from former and misspelled team names to standard names."""
        return Lookup(self._inputs.table("team_aliases"))

    @cached_property
    def venue_aliases(self) -> Lookup:
        """Lookup from venue name variants to standard names."""
        return Lookup(self._inputs.table("venue_aliases"))

    @cached_property
    def city_aliases(self) -> Lookup:
        """Lookup from former city names to standard names."""
        return Lookup(self._inputs.table("city_aliases"))

    @cached_property
    def venue_cities(self) -> Lookup:
        """Lookup from standard venue name to city, used to fill missing cities."""
        return Lookup(self._inputs.table("venue_cities"))

    @cached_property
    def listing(self) -> DataFrame:
        """Union of the four rule tables, with columns `rule_kind`, `source_label` and `result_label`."""
        return union_by_name(
            self._inputs.table(table)
            .select(F.lit(kind), "*")
            .toDF("rule_kind", "source_label", "result_label")
            for kind, table in RULE_TABLES.items()
        )


def apply_aliases(df: DataFrame, aliases: Lookup, columns: Sequence[str]) -> DataFrame:
    """Replace each column with `<name>_raw` and `<name>_standard` using a non-recursive, exact-match lookup."""
    renamed = df.withColumnsRenamed({name: f"{name}_raw" for name in columns})
    mapped = aliases.add(
        renamed, {f"{name}_standard": f"{name}_raw" for name in columns}
    )
    return mapped.withColumns(
        {
            f"{name}_standard": F.coalesce(f"{name}_standard", f"{name}_raw")
            for name in columns
        }
    )


def standardize_calendar(raw_matches: DataFrame) -> DataFrame:
    """Rename `id` to `match_id`, trim the season and parse the date. Invalid dates become null."""
    season = F.col("season_standard")
    date = F.col("match_date")
    return (
        raw_matches.withColumnsRenamed(
            {"id": "match_id", "season": "season_raw", "date": "date_raw"}
        )
        .withColumns(
            {
                "season_standard": trimmed(F.col("season_raw")),
                "match_date": valid_date(F.col("date_raw")),
            }
        )
        .withColumns(
            {
                "season_start_year": season_start_year(season),
                "match_year": F.year(date),
                "match_month": F.month(date),
                "match_day": F.dayofmonth(date),
            }
        )
    )


def standardize_teams(matches: DataFrame, rules: CleaningRules) -> DataFrame:
    """Standardize the names of both teams, the toss winner and the match winner."""
    return apply_aliases(matches, rules.team_aliases, MATCH_TEAM_COLUMNS)


def standardize_venues(matches: DataFrame, rules: CleaningRules) -> DataFrame:
    """Standardize venue names."""
    return apply_aliases(matches, rules.venue_aliases, ["venue"])


def standardize_places(matches: DataFrame, rules: CleaningRules) -> DataFrame:
    """Standardize venue and city names, and fill missing cities from the standardized venue."""
    standardized = apply_aliases(
        standardize_venues(matches, rules), rules.city_aliases, ["city"]
    )
    enriched = rules.venue_cities.add(standardized, {"city_of_venue": "venue_standard"})
    return enriched.withColumn(
        "city_standard", F.coalesce("city_standard", "city_of_venue")
    ).drop("city_of_venue")


def clean_matches(raw_matches: DataFrame, rules: CleaningRules) -> DataFrame:
    """Build the clean match table."""
    return standardize_places(
        standardize_teams(standardize_calendar(raw_matches), rules), rules
    ).to(MATCHES_CLEAN)


def clean_deliveries(raw_deliveries: DataFrame, rules: CleaningRules) -> DataFrame:
    """Build the clean delivery table: standardize team names and add boolean and 0/1 legal-delivery flags."""
    is_legal = is_legal_ball()
    deliveries = apply_aliases(
        raw_deliveries, rules.team_aliases, DELIVERY_TEAM_COLUMNS
    )
    flagged = deliveries.withColumns(
        {"is_legal_delivery": is_legal, "legal_ball": is_legal.cast("bigint")}
    )
    return flagged.to(DELIVERIES_CLEAN)
