"""Join helpers with explicit cardinality and size checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from creaseline.functions.aggregates import total
from creaseline.operators.reshape import alias_columns
from creaseline.sources.workspace import materialize

MAX_BROADCAST_KEYS = 500_000
MAX_BROADCAST_BLOCKS = 2_000_000
# Sentinel block for nulls. No 64-bit integer maps to it.
NULL_BLOCK = 2**60
# The number of balls in an over. A wider row would waste memory when a key has no adjacent keys in its task.
KEYS_PER_ROW = 6


class CardinalityError(ValueError):
    """A join side that was declared unique contains duplicate keys."""


def attach(
    df: DataFrame, per_key_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-key results back onto a DataFrame whose keys may be skewed. The join is null-safe.

    Adaptive query execution can split a skewed key only if the join does not share its shuffles with an upstream
    or downstream aggregate. Joining on a struct of the keys guarantees that.
    """
    key_struct = F.struct(*keys).alias("_key")
    return (
        df.select("*", key_struct)
        .join(per_key_df.select("*", key_struct).drop(*keys), "_key", how)
        .drop("_key")
    )


def salted_left_join(
    df: DataFrame, per_key_df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join one row per key onto `df`, salting the keys with a hash of `salt_cols`. The join is null-safe.

    Each right-side row is replicated only for the salts that occur with its key: once for a rare key, and at most once
    per shuffle partition for a hot key. `df` is read twice, so it should be materialized.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(num_salts)))
    replicated = attach(salted.select(*keys, "_salt").distinct(), per_key_df, keys)
    return attach(salted, replicated, [*keys, "_salt"], "left").drop("_salt")


def require_unique(
    df: DataFrame, keys: Sequence[str], description: str = "the frame"
) -> None:
    """Raise `CardinalityError` if a key occurs more than once."""
    duplicate = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .first()
    )
    if duplicate is not None:
        key = ", ".join(f"{name}={duplicate[name]!r}" for name in keys)
        raise CardinalityError(
            f"{key} occurs {duplicate['copies']} times in {description}"
        )


def checked_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    one_to_one: bool = False,
) -> DataFrame:
    """Perform a many-to-one or one-to-one join, raising `CardinalityError` if duplicate keys could cause fan-out."""
    require_unique(right, keys, "the right side of the join")
    if one_to_one:
        require_unique(left, keys, "the left side of the join")
    return left.join(right, list(keys), how)


def profile_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a one-row profile of a left join on non-null keys, computed from key counts without running the join.

    When a composite key ends in an integer, it is often a sequence starting at 1, like the balls of an over.
    Adjacent keys are counted in separate columns of one row, so their shared prefix is shuffled only once.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    *prefix_keys, last_key = keys
    if prefix_keys and isinstance(
        tagged_keys.select(last_key).schema[0].dataType, IntegralType
    ):
        seq_num = F.col(last_key)
        bucket_size = F.lit(KEYS_PER_ROW)
        bucket = F.call_function("div", seq_num, bucket_size) + (
            seq_num % bucket_size > 0
        ).cast("int")
        grouped = tagged_keys.groupBy(*prefix_keys, bucket)
        key_predicates = [
            F.pmod(F.zeroifnull(seq_num), bucket_size) == offset
            for offset in range(KEYS_PER_ROW)
        ]
    else:
        grouped, key_predicates = tagged_keys.groupBy(*keys), [F.lit(True)]
    is_left = F.col("is_left")
    counts = [
        (F.count_if(is_key & is_left), F.count_if(is_key & ~is_left))
        for is_key in key_predicates
    ]
    metrics = {
        "left_rows": sum(left_count for left_count, _ in counts),
        "unmatched_rows": sum(
            F.when(right_count == 0, left_count).otherwise(0)
            for left_count, right_count in counts
        ),
        "repeated_right_keys": sum(
            (right_count > 1).cast("int") for _, right_count in counts
        ),
        "joined_rows": sum(
            left_count * F.greatest(right_count, F.lit(1))
            for left_count, right_count in counts
        ),
    }
    return grouped.agg(*alias_columns(metrics)).agg(
        *[total(name).alias(name) for name in metrics]
    )


class KeySet:
    """A materialized, counted set of distinct keys for filtering large tables.

    Up to `broadcast_limit` keys are broadcast to avoid shuffling the large table. Larger sets use a shuffle join. If
    their first column is an integer ID, an `IdBitmap` prefilters the table so only rows with a matching ID are shuffled.
    """

    def __init__(self, keys: DataFrame, broadcast_limit: int = MAX_BROADCAST_KEYS):
        observation = Observation()
        self.columns = keys.columns
        self._keys = materialize(keys.observe(observation, F.count("*").alias("size")))
        self.size = observation.get["size"]
        self.is_broadcast = self.size <= broadcast_limit
        has_id = isinstance(keys.schema[0].dataType, IntegralType)
        self._ids = (
            IdBitmap(self._keys.select(self.columns[0]).dropna())
            if has_id and not self.is_broadcast
            else None
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        keys = F.broadcast(self._keys) if self.is_broadcast else self._keys
        return (
            (self._ids.keep(df) if self._ids else df)
            .join(keys, self.columns, how)
            .select(*df.columns)
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set. If the set is empty, `df` is not scanned."""
        return self._join(df, "left_semi") if self.size else df.limit(0)

    def remove(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        if self._ids:
            return self._ids.remove(df).union(self._join(df, "left_anti"))
        return self._join(df, "left_anti") if self.size else df


class IdBitmap:
    """A sparse bitmap of integer IDs for filtering large tables, stored as one bitmask per non-empty block of 64 IDs.

    The last column of `ids` is the ID, which may be null. Any preceding columns define the ID's scope.
    Up to `broadcast_limit` blocks are broadcast to avoid shuffling the large table. Larger bitmaps use a shuffle join.
    """

    def __init__(self, ids: DataFrame, broadcast_limit: int = MAX_BROADCAST_BLOCKS):
        *self._scope, id_col = ids.columns
        id_col = F.col(id_col).cast("bigint")
        observation = Observation()
        self._block = F.coalesce(F.shiftright(id_col, 6), F.lit(NULL_BLOCK)).alias(
            "_block"
        )
        self._bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.zeroifnull(id_col).bitwiseAND(63)
        )
        masks = ids.groupBy(*self._scope, self._block).agg(
            F.bit_or(self._bit).alias("_mask")
        )
        self._masks = materialize(
            masks.observe(observation, F.count("*").alias("blocks"))
        )
        self.blocks = observation.get["blocks"]
        self.is_broadcast = self.blocks <= broadcast_limit

    def _looked_up(self, df: DataFrame) -> DataFrame:
        masks = F.broadcast(self._masks) if self.is_broadcast else self._masks
        packed = df.select(
            F.struct("*").alias("_row"),
            *self._scope,
            self._block,
            self._bit.alias("_bit"),
        )
        is_member = F.zeroifnull("_mask").bitwiseAND(F.col("_bit")) != 0
        return packed.join(masks, [*self._scope, "_block"], "left").select(
            "_row", is_member.alias("_is_member")
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ID is in the bitmap. If the bitmap is empty, `df` is not scanned."""
        return (
            self._looked_up(df).filter("_is_member").select("_row.*")
            if self.blocks
            else df.limit(0)
        )

    def remove(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ID is not in the bitmap."""
        return (
            self._looked_up(df).filter(~F.col("_is_member")).select("_row.*")
            if self.blocks
            else df
        )
