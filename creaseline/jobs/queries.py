"""Entry points that run each batch job end to end from an input directory, materializing any prerequisites.

Tables are written to `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Failed checks are
reported in the returned rows; the CLI also reflects them in its exit code.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from creaseline.jobs import (
    clean,
    corrections,
    export,
    integrity,
    validate,
)
from creaseline.plans.database import Database
from creaseline.plans.layers import RAW_TABLE_NAMES, VIEW_NAMES, Archive, SummaryTables
from creaseline.sources.inputs import InputFolder
from creaseline.sources.outputs import OutputStores


def clean_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Standardize dates, seasons, teams, venues and cities, and write the clean match table."""
    return clean.store_clean_matches(
        Archive(spark, data_dir), OutputStores(spark, output_dir).clean, strict
    )


def clean_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize team names, flag legal deliveries, and write the clean delivery table."""
    return clean.store_clean_deliveries(
        Archive(spark, data_dir), OutputStores(spark, output_dir).clean
    )


def refresh_batting_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the batting summary from the change feed, overwriting only affected season partitions."""
    archive = Archive(spark, data_dir)
    target = OutputStores(spark, output_dir).maintained("batting_summary")
    matches = archive.dated_matches
    deliveries = archive.raw_deliveries
    feed = archive.inputs.table("delivery_feed")
    corrections.store_batting_summary(
        matches, deliveries, target, archive.inputs.fingerprint(*RAW_TABLE_NAMES)
    )
    return corrections.refresh_batting_summary(
        matches, deliveries, feed, target
    ).select(
        "season",
        "batter",
        "matches",
        "runs",
        "balls_faced",
        "fours",
        "sixes",
        "dismissals",
        "strike_rate",
        "batting_average",
        "refreshed",
    )
