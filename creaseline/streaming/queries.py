"""Entry points for the streaming jobs that consume an input directory's delivery feed.

Without `every`, a job processes all available events and returns its result. Rerunning with the same `output_dir`
reads only new events. With a trigger interval such as `30 seconds`, the job runs until stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from creaseline.plans.layers import Archive
from creaseline.sources.inputs import InputFolder
from creaseline.sources.outputs import OutputStores
from creaseline.streaming.cleaning import CleanFeed
from creaseline.streaming.monitoring import FeedHealth, PlaySessions
from creaseline.streaming.scores import Scoreboard, SeasonLeaders

# Split a large backlog into micro-batches of about this size to limit reprocessing after an interruption.
MAX_BYTES_PER_TRIGGER = 64 * 1024**3


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputFolder(spark, data_dir).stream(
        "delivery_feed", maxBytesPerTrigger=MAX_BYTES_PER_TRIGGER
    )


def stream_clean_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate events, quarantine invalid ones, and append the rest to a table."""
    store = OutputStores(spark, output_dir).live("clean_deliveries")
    return CleanFeed(store, Archive(spark, data_dir).rules.team_aliases).follow(
        _read_feed_stream(spark, data_dir), every
    )


def stream_live_scoreboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the live score of every innings, accounting for corrections and voided deliveries."""
    return Scoreboard(OutputStores(spark, output_dir).live("scoreboard")).follow(
        _read_feed_stream(spark, data_dir), every
    )


def stream_season_leaders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain leaderboards of each season's top ten run scorers and wicket takers."""
    store = OutputStores(spark, output_dir).live("season_leaders")
    return SeasonLeaders(store, InputFolder(spark, data_dir)).follow(
        _read_feed_stream(spark, data_dir), every
    )


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track hourly counts of redeliveries, corrections, late events and bad run totals."""
    return FeedHealth(OutputStores(spark, output_dir).live("feed_health")).follow(
        _read_feed_stream(spark, data_dir), every
    )


def stream_play_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Split each live match into sessions of continuous play to identify innings breaks and rain stoppages."""
    return PlaySessions(OutputStores(spark, output_dir).live("play_sessions")).follow(
        _read_feed_stream(spark, data_dir), every
    )
