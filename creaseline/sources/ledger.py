"""Append-only tables that let a merge or micro-batch write only new rows and read only the affected keys."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.operators.joins import KeySet
from creaseline.sources.store import DraftRelease, Release

FOLDERS_PER_TIER = 8
PUSHED_KEYS = 2_000
# Parquet can skip pages whose min/max range contains no requested key, so small pages make lookups cheap.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


class KeyFilter:
    """Filter a table to the keys in a single-column DataFrame.

    Up to `PUSHED_KEYS` distinct keys are pushed down as a scan predicate. Larger key sets use an equivalent join.
    """

    def __init__(self, keys_df: DataFrame):
        (self._column,), distinct_keys = keys_df.columns, keys_df.distinct()
        self._few = [key for (key,) in distinct_keys.limit(PUSHED_KEYS + 1).collect()]
        self._many = KeySet(distinct_keys) if len(self._few) > PUSHED_KEYS else None

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys."""
        return (
            self._many.keep(df)
            if self._many
            else df.filter(F.col(self._column).isin(self._few))
        )


@dataclass(frozen=True)
class Ledger:
    """An append-only table in a store, with files sorted by `key` and rows merged on read by `condense`.

    `condense` must give the same result whether applied incrementally or in one pass. Each append writes a new
    folder. A full tier is compacted into one folder in the next tier, so after n appends each row has been
    rewritten about log n times.
    """

    name: str
    key: str
    condense: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def append(self, draft: DraftRelease, rows: DataFrame) -> None:
        """Append rows that `condense` has already merged, compacting any full tiers."""
        folders = draft.tables[self.name].folders if self.name in draft.tables else {}
        tier = next(
            tier
            for tier in count()
            if len(folders.get(str(tier), [])) < FOLDERS_PER_TIER - 1
        )
        if tier:
            rows = self.condense(
                rows.unionByName(draft.read(self.name, range(tier)))
            ).hint("rebalance", self.key)
        draft.write_part(
            self.name,
            rows.sortWithinPartitions(self.key),
            tier,
            range(tier),
            SMALL_PAGE_OPTIONS,
        )

    def read(self, release: Release, key_filter: KeyFilter | None = None) -> DataFrame:
        """Read the merged rows, optionally restricted to the keys in `key_filter`."""
        rows = release.read(self.name)
        rows = key_filter.keep(rows) if key_filter else rows
        return self.condense(rows) if len(release.locations(self.name)) > 1 else rows
