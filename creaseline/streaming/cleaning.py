"""Streaming standardization, validation and deduplication of feed events."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions import cricket
from creaseline.functions.aggregates import true_condition_names
from creaseline.functions.logic import null_as_false
from creaseline.operators.duplicates import latest_per_key
from creaseline.operators.lookup import Lookup
from creaseline.parallel import in_parallel
from creaseline.plans.cleaning import apply_aliases
from creaseline.schemas import DELIVERY_FEED, DELIVERY_TEAM_COLUMNS
from creaseline.sources.ledger import Ledger, KeyFilter
from creaseline.sources.store import DraftRelease, Store
from creaseline.streaming.sink import FeedSink

SOUND = "sound_events"
QUARANTINED = "quarantined_events"


def _rejection_conditions() -> dict[str, Column]:
    details_missing = F.isnull("player_dismissed") | F.isnull("dismissal_kind")
    return {
        "negative_runs": cricket.has_negative_runs(),
        "run_arithmetic": cricket.has_wrong_total(),
        "wicket_details_missing": (F.col("is_wicket") == 1) & details_missing,
    }


def _append_new_events(
    draft: DraftRelease, table: str, events: DataFrame, in_play: KeyFilter | None
) -> None:
    """Append events not already in the table. Duplicates share a match, so only the batch's matches are checked."""
    ledger = Ledger(table, "match_id")
    new_events = latest_per_key(events, ["event_id"], ["sent_at"])
    if in_play:
        new_events = new_events.join(
            ledger.read(draft, in_play), "event_id", "left_anti"
        )
    ledger.append(draft, new_events)


class CleanFeed(FeedSink):
    """Writes each event exactly once: valid events to one table, invalid events with rejection reasons to another.

    Events are deduplicated against the target tables. Stateful streaming deduplication would keep every ID in
    executor state indefinitely and shuffle all duplicates of an event to a single task.
    """

    def __init__(self, root_store: Store, team_aliases: Lookup):
        super().__init__(root_store)
        self._team_aliases = team_aliases

    def entries(self, events: DataFrame) -> DataFrame:
        standardized_df = apply_aliases(
            events, self._team_aliases, DELIVERY_TEAM_COLUMNS
        ).withColumnsRenamed(
            {f"{name}_standard": name for name in DELIVERY_TEAM_COLUMNS}
        )
        return standardized_df.select(
            *DELIVERY_FEED.names, cricket.is_legal_ball().alias("is_legal_delivery")
        )

    def merge(
        self, draft: DraftRelease, batch_df: DataFrame, in_play: KeyFilter | None
    ) -> None:
        conditions = _rejection_conditions()
        is_invalid = null_as_false(reduce(or_, conditions.values()))
        tables = {
            SOUND: batch_df.filter(~is_invalid),
            QUARANTINED: batch_df.filter(is_invalid).withColumn(
                "reasons", true_condition_names(conditions)
            ),
        }
        in_parallel(
            draft.spark,
            [
                partial(_append_new_events, draft, *table, in_play)
                for table in tables.items()
            ],
        )

    def read(self) -> DataFrame:
        """Return the valid events processed so far."""
        return self.store.read(SOUND)

    def quarantined(self) -> DataFrame:
        """Return the events quarantined so far, with their rejection reasons."""
        return self.store.read(QUARANTINED)
