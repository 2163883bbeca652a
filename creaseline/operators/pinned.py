"""Repeatedly join new values to a large cached table without reshuffling the table."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.operators.placement import task_count
from creaseline.sources.workspace import work_table

ROWS_PER_BLOCK = 50_000


@dataclass(frozen=True)
class BlockCachedRows:
    """Cached rows partitioned by block, with a `slots` index mapping each key to its position in each block."""

    rows: DataFrame
    slots: DataFrame
    tasks: int

    def attach(self, values_df: DataFrame) -> DataFrame:
        """Join values to the cached rows. `values_df` must have two columns (key, value) and exactly one row per key."""
        key, value = values_df.columns
        sorted_values = F.sort_array(F.collect_list(F.struct("_slot", value)))[value]
        slot_values = (
            self.slots.join(values_df, key)
            .select(F.inline("_slots"), value)
            .repartition(self.tasks, "_block")
        )
        block_values = slot_values.groupBy("_block").agg(sorted_values.alias("_values"))
        joined = self.rows.join(block_values.hint("shuffle_hash"), "_block")
        return joined.withColumn(value, F.element_at("_values", F.col("_slot"))).drop(
            "_block", "_slot", "_values"
        )


@contextmanager
def pinned(
    rows: DataFrame, key: str, group: str, spread_by: str
) -> Iterator[BlockCachedRows]:
    """Repartition a stored table once into blocks by `group` and persist it to executor disk. Keys must be non-null.

    Large groups are salted by `spread_by`, which also splits hot keys across blocks. The grouping does not affect the
    result. The fewer groups each `key` and `spread_by` value occurs in, the less data is shuffled when joining on
    `key` and aggregating by `spread_by`.
    """
    block_counts = rows.groupBy(group).agg(
        F.ceil(F.count("*") / ROWS_PER_BLOCK).alias("_pieces")
    )
    large_groups = block_counts.filter(F.col("_pieces") > 1).withColumnRenamed(
        group, "_group"
    )
    with_block_counts = rows.join(
        F.broadcast(large_groups), F.col(group).eqNullSafe(F.col("_group")), "left"
    )
    block_id = F.xxhash64(group, F.pmod(F.xxhash64(spread_by), F.col("_pieces")))
    num_tasks = task_count(rows.sparkSession, rows.count())
    blocks = with_block_counts.select(
        *rows.drop(group).columns, block_id.alias("_block")
    ).repartition(num_tasks, "_block")
    slot = F.dense_rank().over(Window.partitionBy("_block").orderBy(key))
    cached = blocks.withColumn("_slot", slot).persist(StorageLevel.DISK_ONLY)
    try:
        key_positions = cached.select(key, "_block", "_slot").distinct()
        slots = key_positions.groupBy(key).agg(
            F.collect_list(F.struct("_block", "_slot")).alias("_slots")
        )
        yield BlockCachedRows(cached, work_table(slots, "slots"), num_tasks)
    finally:
        cached.unpersist()
