"""Read-only reports on the impact of existing cleaning rules and on candidates for new ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.exploration.overview import player_mentions
from creaseline.functions.aggregates import label_of_largest
from creaseline.functions.text import name_key, venue_stem
from creaseline.operators.components import connected_components
from creaseline.operators.joins import attach
from creaseline.operators.reshape import explode_rows, union_by_name
from creaseline.plans.cleaning import CleaningRules, standardize_venues
from creaseline.schemas import DELIVERY_TEAM_COLUMNS, MATCH_TEAM_COLUMNS
from creaseline.sources.workspace import materialize


def alias_impact(
    raw_matches: DataFrame, raw_deliveries: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Count the raw values changed by each alias and city-fill rule. Unused rules are reported with a count of 0."""
    match_labels = [
        *[("team", F.col(name)) for name in MATCH_TEAM_COLUMNS],
        ("venue", F.col("venue_raw")),
        ("city", F.col("city")),
        ("city_fill", F.when(F.isnull("city"), F.col("venue_standard"))),
    ]
    delivery_labels = [("team", F.col(name)) for name in DELIVERY_TEAM_COLUMNS]
    sources = [
        (standardize_venues(raw_matches, rules), match_labels),
        (raw_deliveries, delivery_labels),
    ]
    source_labels = union_by_name(
        df.select(
            explode_rows(
                {"rule_kind": kind, "source_label": label} for kind, label in labels
            )
        )
        for df, labels in sources
    )
    join_keys = ["rule_kind", "source_label"]
    occurrences = source_labels.groupBy(*join_keys).agg(
        F.count("*").alias("affected_values")
    )
    impact = rules.listing.join(occurrences, join_keys, "left").fillna(
        0, ["affected_values"]
    )
    return impact.withColumn("observed", F.col("affected_values") > 0)


def player_name_variants(
    raw_matches: DataFrame, raw_deliveries: DataFrame
) -> DataFrame:
    """Find player names that differ only in case, periods or whitespace, and suggest the most common spelling."""
    mentions = player_mentions(raw_matches, raw_deliveries).groupBy(
        F.col("value").alias("name")
    )
    name_counts = mentions.agg(F.sum("row_count").alias("occurrences")).withColumn(
        "name_key", name_key(F.col("name"))
    )
    # Materializing also blocks filter pushdown, which would compute the key per raw value instead of per distinct name.
    names = materialize(name_counts).filter(F.col("name_key") != "")
    spellings = names.groupBy("name_key").agg(
        F.count("*").alias("variants"),
        label_of_largest(F.col("name"), F.col("occurrences")).alias("suggested_name"),
    )
    name_variants = attach(names, spellings.filter(F.col("variants") > 1), ["name_key"])
    return name_variants.select(
        "name", "name_key", "occurrences", "variants", "suggested_name"
    )


def _spelling_key(label: Column) -> Column:
    stem = venue_stem(label)
    # Stems never contain commas, so the comma-prefixed fallback key cannot collide with a stem.
    return F.when(stem != "", stem).otherwise(F.concat(F.lit(","), label))


def venue_alias_groups(raw_matches: DataFrame, venue_aliases: DataFrame) -> DataFrame:
    """Group venue labels into connected components linked by aliases and spelling variants.

    Labels that share a stem map to a single node, so the graph has at most one edge per alias.
    """
    mentions = raw_matches.select("venue", F.lit(1).alias("matches")).union(
        venue_aliases.select(F.explode(F.array("raw_name", "standard_name")), F.lit(0))
    )
    venue_counts = mentions.groupBy("venue").agg(F.sum("matches").alias("matches"))
    edges = venue_aliases.select(
        *[_spelling_key(F.col(name)).alias(name) for name in venue_aliases.columns]
    )
    venue_components = (
        venue_counts.withColumn("node", _spelling_key(F.col("venue")))
        .join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    group_stats = venue_components.groupBy("component").agg(
        F.min("venue").alias("venue_group"),
        F.count("*").alias("group_size"),
        F.sum("matches").alias("group_matches"),
    )
    grouped_venues = attach(venue_components, group_stats, ["component"])
    return grouped_venues.select(
        "venue", "venue_group", "group_size", "matches", "group_matches"
    )
