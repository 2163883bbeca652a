"""Feed health metrics and match sessionization. All events are counted, regardless of revision."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions.cricket import has_wrong_total
from creaseline.sources.ledger import Ledger, KeyFilter
from creaseline.sources.store import DraftRelease
from creaseline.streaming.live_table import LiveTable, net_total, with_sign

HEALTH_WINDOW = timedelta(hours=1)
LATENESS_THRESHOLD = timedelta(minutes=10)
SESSION_GAP = timedelta(minutes=15)

MICROSECOND = timedelta(microseconds=1)


def _seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def _window_start(duration: timedelta, timestamp_col: str) -> Column:
    """Return the start of a timestamp's tumbling window. Windows are epoch-aligned and independent of time zone."""
    micros = F.unix_micros(timestamp_col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(duration // MICROSECOND)))


class FeedHealth(LiveTable):
    """Counts redeliveries, corrections, voids, late events and bad totals per UTC hour of play."""

    FLAGS = ("corrections", "voids", "late_events", "bad_totals")

    def entries(self, events: DataFrame) -> DataFrame:
        delay = _seconds_between("bowled_at", "sent_at")
        return events.select(
            "match_id",
            "event_id",
            _window_start(HEALTH_WINDOW, "bowled_at").alias("window_start"),
            (F.col("revision") > 1).alias("corrections"),
            F.col("is_void").alias("voids"),
            (delay > LATENESS_THRESHOLD.total_seconds()).alias("late_events"),
            has_wrong_total().alias("bad_totals"),
            delay.alias("delay_seconds"),
            F.lit(1).cast("bigint").alias("copies"),
        )

    def condense(self, entries: DataFrame) -> DataFrame:
        return entries.groupBy(*entries.drop("copies").columns).agg(
            F.sum("copies").alias("copies")
        )

    def by_match(self, ledger_df: DataFrame) -> DataFrame:
        return ledger_df.groupBy("match_id", "window_start").agg(
            F.sum("copies").alias("received_rows"),
            F.count("*").alias("events"),
            F.lit(1).alias("matches"),
            *[F.count_if(flag).alias(flag) for flag in self.FLAGS],
            F.max("delay_seconds").alias("max_delay_seconds"),
        )

    def _by_hour(self, changes: DataFrame) -> DataFrame:
        count_cols = ["received_rows", "events", "matches", *self.FLAGS]
        # Events are never removed from their hourly window, so the maximum delay never needs to be retracted.
        return changes.groupBy("window_start").agg(
            *[net_total(name) for name in count_cols],
            F.max("max_delay_seconds").alias("max_delay_seconds"),
        )

    @property
    def _hours(self) -> Ledger:
        return Ledger("hours", "window_start", lambda df: self._by_hour(with_sign(df)))

    def roll_up(
        self, draft: DraftRelease, changes: DataFrame, match_filter: KeyFilter | None
    ) -> None:
        self._hours.append(draft, self._by_hour(changes))

    def read(self) -> DataFrame:
        return self._hours.read(self.store.current())


class PlaySessions(LiveTable):
    """Splits each match into sessions of continuous play. A late event that bridges a gap merges two sessions."""

    def entries(self, events: DataFrame) -> DataFrame:
        return events.select("match_id", "event_id", "bowled_at")

    def condense(self, entries: DataFrame) -> DataFrame:
        return entries.distinct()

    def by_match(self, ledger_df: DataFrame) -> DataFrame:
        # Pre-aggregate into time buckets of length SESSION_GAP, which are too short to contain a session break. The
        # window then processes only a few rows per hour of a match, regardless of event volume.
        buckets = ledger_df.groupBy(
            "match_id", _window_start(SESSION_GAP, "bowled_at").alias("slot")
        ).agg(
            F.min("bowled_at").alias("first"),
            F.max("bowled_at").alias("last"),
            F.count("*").alias("events"),
        )
        window = Window.partitionBy("match_id").orderBy("slot")
        gap_seconds = _seconds_between(F.lag("last").over(window), "first")
        gaps_df = buckets.withColumn(
            "break_seconds",
            F.when(gap_seconds > SESSION_GAP.total_seconds(), gap_seconds),
        )
        sessions = gaps_df.withColumn(
            "session", F.count("break_seconds").over(window)
        ).groupBy("match_id", "session")
        return sessions.agg(
            F.min("first").alias("first_ball_at"),
            F.max("last").alias("last_ball_at"),
            F.sum("events").alias("events"),
            F.max("break_seconds").alias("break_seconds"),
        ).drop("session")
