"""A `foreachBatch` sink that merges micro-batches into stored tables and accepts arbitrarily late events.

A watermark would drop corrections that arrive days after a match, and without one Spark could never evict its
state. State is therefore kept in ledgers on shared storage, sorted by match. Each batch appends to the ledgers and
pushes its match IDs down as a filter when reading them.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from creaseline.sources.ledger import KeyFilter
from creaseline.sources.store import DraftRelease, RetentionPolicy, Store

# Readers must finish within this many batches, after which their release's files may be deleted.
RELEASES_KEPT = 50


class FeedSink(ABC):
    """Base class for sinks that update stored tables from the feed, publishing one release per micro-batch."""

    def __init__(self, root_store: Store):
        """Store the output tables and the streaming checkpoint under `root_store`."""
        self._folder = root_store.root
        self._retention = RetentionPolicy(RELEASES_KEPT)
        self.store = root_store.child("tables")

    @abstractmethod
    def entries(self, events: DataFrame) -> DataFrame:
        """Project events to the columns the sink needs, including `match_id`."""

    @abstractmethod
    def merge(
        self, draft: DraftRelease, batch_df: DataFrame, in_play: KeyFilter | None
    ) -> None:
        """Merge a batch into the draft's tables. `in_play` filters on its match IDs, or is None for the first batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit the tables and batch ID atomically. Skip a committed batch that is replayed after a restart."""
        release = self.store.current()
        last_batch_id = release.notes.get("batch_id", -1)
        if batch_id == last_batch_id:
            return
        if batch_id != last_batch_id + 1:
            raise RuntimeError(
                f"{self._folder} is at batch {last_batch_id}, but the stream is at batch {batch_id}"
            )
        match_filter = (
            KeyFilter(batch_df.select("match_id")) if release.tables else None
        )
        with self.store.draft(release) as draft:
            self.merge(draft, batch_df, match_filter)
            draft.publish(batch_id=batch_id)
        self._retention.clear_after(draft)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists.

        With a trigger interval such as `30 seconds`, run until stopped. Otherwise, process available events and stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.entries(stream_df).writeStream.foreachBatch(self.apply_batch)
        return (
            writer.option("checkpointLocation", f"{self._folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def follow(self, stream_df: DataFrame, every: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate, and return the result."""
        self.start(stream_df, every).awaitTermination()
        self.settle()
        return self.read()

    def settle(self) -> None:
        """Apply changes from non-streaming inputs, which do not trigger a micro-batch."""
