"""Apply a lookup table, such as rename rules, to a large DataFrame."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.operators.joins import CardinalityError, checked_join

MAX_INLINE_ROWS = 500


def _constant_array(values: Iterable[str]) -> Column:
    """Build an array literal that Spark parses once during planning. `F.lit` would make one JVM call per element."""
    return F.from_json(
        F.lit(json.dumps(list(values))), "array<string>", {"mode": "FAILFAST"}
    )


class Lookup:
    """A two-column string lookup table with one value per key. Conflicting values raise `CardinalityError`.

    Up to `inline_limit` rows are inlined in the plan as a map literal. That adds negligible cost to a scan, whereas even
    a broadcast join on strings is slower than the scan itself. Larger tables use the join strategy that suits their size.
    """

    def __init__(self, table: DataFrame, inline_limit: int = MAX_INLINE_ROWS):
        self._table = table.dropna()
        rows = self._table.limit(inline_limit + 1).collect()
        self.is_inline = len(rows) <= inline_limit
        entries = dict(rows)
        for key, value in rows:
            if entries[key] != value:
                raise CardinalityError(
                    f"{key!r} is listed as both {value!r} and {entries[key]!r}"
                )
        self._keys = [F.lit(key) for key in entries]
        self._map = F.map_from_arrays(
            _constant_array(entries), _constant_array(entries.values())
        )

    def _inline(self, source_col: str) -> Column:
        # Map lookups in Spark are linear scans, so guard with `isin`, which uses a hash set.
        return F.when(F.col(source_col).isin(self._keys), self._map[F.col(source_col)])

    def add(self, df: DataFrame, source_by_target: Mapping[str, str]) -> DataFrame:
        """Add each target column with the lookup value for its source column, or null if there is no match."""
        if self.is_inline:
            return df.withColumns(
                {
                    target_col: self._inline(source_col)
                    for target_col, source_col in source_by_target.items()
                }
            )
        for target_col, source_col in source_by_target.items():
            df = checked_join(
                df, self._table.distinct().toDF(source_col, target_col), [source_col]
            )
        return df
