"""Verify that cleaning applied exactly the approved alias mappings and city fills."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.aggregates import total
from creaseline.functions.text import is_blank
from creaseline.operators.reshape import explode_rows, union_by_name
from creaseline.plans.cleaning import CleaningRules
from creaseline.quality.checks import WARN, Check, row_count_check, run_checks
from creaseline.schemas import DELIVERY_TEAM_COLUMNS, MATCH_TEAM_COLUMNS


def _unpivot_label_mappings(
    df: DataFrame, column_kinds: dict[str, str], cell_count: Column
) -> DataFrame:
    return df.select(
        explode_rows(
            {
                "kind": kind,
                "raw": F.col(f"{name}_raw"),
                "standard": F.col(f"{name}_standard"),
                "cells": cell_count,
            }
            for name, kind in column_kinds.items()
        )
    )


def audit_label_mappings(
    matches: DataFrame, deliveries: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Return each distinct `raw` to `standard` label mapping in the clean tables, with its count in `cells`.

    `is_wrong` flags mappings that differ from the rules. `is_former` flags standard labels the rules would remap.
    """
    match_kinds = dict.fromkeys(MATCH_TEAM_COLUMNS, "team") | {
        "venue": "venue",
        "city": "city",
    }
    by_teams = deliveries.groupBy(
        *[
            f"{name}_{suffix}"
            for name in DELIVERY_TEAM_COLUMNS
            for suffix in ("raw", "standard")
        ]
    )
    match_labels = _unpivot_label_mappings(matches, match_kinds, F.lit(1))
    delivery_labels = _unpivot_label_mappings(
        by_teams.count(), dict.fromkeys(DELIVERY_TEAM_COLUMNS, "team"), F.col("count")
    )
    mappings = (
        match_labels.union(delivery_labels)
        .groupBy("kind", "raw", "standard")
        .agg(F.sum("cells").alias("cells"))
    )
    joined_df = mappings.join(
        rules.listing.toDF("kind", "raw", "prescribed"), ["kind", "raw"], "left"
    ).join(
        rules.listing.toDF("kind", "standard", "successor"),
        ["kind", "standard"],
        "left",
    )
    is_mismatch = F.isnotnull("raw") & ~F.col("standard").eqNullSafe(
        F.coalesce("prescribed", "raw")
    )
    return joined_df.withColumns(
        {"is_wrong": is_mismatch, "is_former": F.isnotnull("successor")}
    )


def venues_in_multiple_cities(matches: DataFrame) -> DataFrame:
    """Return standardized venues that map to more than one standardized city."""
    city_counts = matches.groupBy(
        F.col("venue_standard").alias("venue"), "city_standard"
    ).agg(F.count("*").alias("matches"))
    venues = city_counts.groupBy("venue").agg(
        F.count("city_standard").alias("city_count"),
        F.sort_array(F.collect_list("city_standard")).alias("cities"),
        F.sum("matches").alias("matches"),
    )
    return venues.filter(F.col("city_count") > 1)


def check_standard_labels(
    matches: DataFrame, deliveries: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Check that labels match the rules, no outdated names remain, and each match has an unambiguous location."""
    cell_count = F.col("cells")
    mapping_checks = {
        f"former_{kind}_labels": Check(
            total(F.when(F.col("is_former") & (F.col("kind") == kind), cell_count)),
            f"Standard {kind} cells that an alias would rename again, as happens when rules chain.",
        )
        for kind in ("team", "venue", "city")
    }
    mapping_checks["mapping_mismatches"] = Check(
        total(F.when(F.col("is_wrong"), cell_count)),
        "Standard cells that differ from one lookup of their raw value.",
    )
    location_checks = {
        "fill_mismatches": row_count_check(
            F.isnull("city_raw")
            & ~F.col("city_standard").eqNullSafe(F.col("city_of_venue")),
            "A missing city was not filled as its venue prescribes.",
        ),
        "blank_venues": row_count_check(
            is_blank(F.col("venue_standard")), "The standard venue is blank."
        ),
        "missing_cities": row_count_check(
            F.isnull("city_standard"), "The city is still missing after cleaning."
        ),
    }
    venue_checks = {
        "venues_in_many_cities": Check(
            F.count("*"), "Venues recorded under several cities.", WARN
        )
    }
    return union_by_name(
        [
            run_checks(
                audit_label_mappings(matches, deliveries, rules), mapping_checks
            ),
            run_checks(
                rules.venue_cities.add(matches, {"city_of_venue": "venue_standard"}),
                location_checks,
            ),
            run_checks(venues_in_multiple_cities(matches), venue_checks),
        ]
    )
