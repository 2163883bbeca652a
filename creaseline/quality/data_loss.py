"""Reconcile raw and clean tables to verify that cleaning loses no data and only consolidates labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.aggregates import total
from creaseline.functions.cricket import BALLS_PER_OVER
from creaseline.operators.duplicates import unpaired_rows
from creaseline.operators.reshape import explode_rows, aggregate_metrics, union_by_name
from creaseline.quality.checks import status
from creaseline.schemas import BALL_KEY, RUN_COLUMNS

# Null is meaningful in these fields, so cleaning must not fill it.
OPTIONAL_MATCH_FIELDS = ["winner", "player_of_match", "result_margin", "method"]
OPTIONAL_DELIVERY_FIELDS = [
    "extras_type",
    "player_dismissed",
    "dismissal_kind",
    "fielder",
]

LABEL_COLUMNS = {
    "season": "season",
    "team1": "team",
    "team2": "team",
    "venue": "venue",
    "city": "city",
}
CONSOLIDATED_METRICS = [
    "season_labels",
    "team_labels",
    "venue_labels",
    "city_labels",
    "null_city",
]


def _profile(matches: DataFrame, deliveries: DataFrame, value_column: str) -> DataFrame:
    """Compute reconciliation metrics for matches and deliveries. Both inputs must use the raw column names."""
    match_metrics = {
        "match_rows": F.count("*"),
        **{
            f"null_{name}": F.count_if(F.isnull(name))
            for name in [*OPTIONAL_MATCH_FIELDS, "city"]
        },
    }
    delivery_metrics = {
        "delivery_rows": F.count("*"),
        **{name: total(name) for name in RUN_COLUMNS},
        "balls_above_six": F.count_if(F.col("ball") > BALLS_PER_OVER),
        **{
            f"null_{name}": F.count_if(F.isnull(name))
            for name in OPTIONAL_DELIVERY_FIELDS
        },
    }
    unpivot_expr = explode_rows(
        {"kind": kind, "label": F.col(name)} for name, kind in LABEL_COLUMNS.items()
    )
    labels = matches.select(unpivot_expr).dropna().distinct()
    label_metrics = {
        f"{kind}_labels": F.count_if(F.col("kind") == kind)
        for kind in LABEL_COLUMNS.values()
    }
    metric_dfs = [
        aggregate_metrics(matches, match_metrics),
        aggregate_metrics(labels, label_metrics),
        aggregate_metrics(deliveries, delivery_metrics),
    ]
    return union_by_name(metric_dfs).toDF("measure", value_column)


def reconcile(
    raw_matches: DataFrame,
    raw_deliveries: DataFrame,
    matches: DataFrame,
    deliveries: DataFrame,
) -> DataFrame:
    """Compare metrics before and after cleaning. Only those in `CONSOLIDATED_METRICS` may change."""
    renamed_matches = matches.toDF(
        *[name.removesuffix("_standard") for name in matches.columns]
    )
    profiles = union_by_name(
        [
            _profile(raw_matches, raw_deliveries, "before_count"),
            _profile(renamed_matches, deliveries, "after_count"),
        ]
    )
    before = F.col("before_count")
    after = F.col("after_count")
    comparison = profiles.groupBy("measure").agg(
        F.sum(before).alias("before_count"), F.sum(after).alias("after_count")
    )

    key_checks = {
        "unmatched_match_ids": (
            raw_matches.select(F.col("id").alias("match_id")),
            matches,
        ),
        "unmatched_ball_keys": (raw_deliveries.select(*BALL_KEY), deliveries),
    }
    unmatched_counts = union_by_name(
        unpaired_rows(raw_keys, clean_df)
        .select(F.lit(name), "*")
        .toDF(*comparison.columns)
        for name, (raw_keys, clean_df) in key_checks.items()
    )
    results = [
        comparison.withColumn(
            "status",
            status((before == after) | F.col("measure").isin(CONSOLIDATED_METRICS)),
        ),
        unmatched_counts.withColumn("status", status(before + after == 0)),
    ]
    return union_by_name(results).select(
        *comparison.columns, (after - before).alias("difference"), "status"
    )
