"""Incrementally maintained tables that late events and corrections can update retroactively."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.sources.ledger import Ledger, KeyFilter
from creaseline.sources.store import DraftRelease
from creaseline.streaming.sink import FeedSink

LEDGER, CHANGES = "ledger", "changes"


def with_sign(df: DataFrame, sign: int = 1) -> DataFrame:
    """Add a `sign` column marking rows as additions to (1) or retractions from (-1) running totals."""
    return df.withColumn("sign", F.lit(sign).cast("bigint"))


def net_total(col_name: str) -> Column:
    """Sum a column weighted by `sign`, keeping the column's name."""
    return F.sum(F.col(col_name) * F.col("sign")).alias(col_name)


def _consolidate_changes(changes: DataFrame) -> DataFrame:
    """Sum the signs of identical rows and drop those whose additions and retractions cancel out."""
    return (
        changes.groupBy(*changes.drop("sign").columns)
        .agg(F.sum("sign").alias("sign"))
        .filter(F.col("sign") != 0)
    )


MATCH_LEDGER = Ledger("by_match", "match_id", _consolidate_changes)


class LiveTable(FeedSink):
    """Base class for incrementally maintained tables. Subclasses define the event state and its aggregation.

    Each batch is appended to a ledger, the affected matches are recomputed, and the delta from their previous rows
    is appended to the result. Events and result rows for other matches are neither shuffled nor rewritten.
    """

    @abstractmethod
    def condense(self, entries: DataFrame) -> DataFrame:
        """Compact entries into the state to retain. Incremental and single-pass compaction must be equivalent."""

    @abstractmethod
    def by_match(self, ledger_df: DataFrame) -> DataFrame:
        """Compute results from compacted entries. Each row must have a `match_id` and depend only on that match."""

    def roll_up(
        self, draft: DraftRelease, changes: DataFrame, match_filter: KeyFilter | None
    ) -> None:
        """Update any cross-match aggregates from the signed changes to the `by_match` results."""

    def merge(
        self, draft: DraftRelease, batch_df: DataFrame, in_play: KeyFilter | None
    ) -> None:
        ledger = Ledger(LEDGER, "match_id", self.condense)
        ledger.append(draft, self.condense(batch_df))
        changes = with_sign(self.by_match(ledger.read(draft, in_play)))
        if in_play:
            retractions = with_sign(MATCH_LEDGER.read(draft, in_play), -1)
            changes = draft.write(
                CHANGES, _consolidate_changes(changes.unionByName(retractions))
            )
        MATCH_LEDGER.append(draft, changes)
        self.roll_up(draft, changes if in_play else MATCH_LEDGER.read(draft), in_play)

    def read(self) -> DataFrame:
        return MATCH_LEDGER.read(self.store.current()).drop("sign")
