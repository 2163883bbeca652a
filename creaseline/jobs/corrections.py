"""Apply delivery inserts, updates and deletes from the scorers' change feed to stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.aggregates import total
from creaseline.jobs.maintained import BASE, Versions
from creaseline.operators.joins import IdBitmap, KeySet
from creaseline.operators.reshape import union_by_name
from creaseline.plans.feed import EVENT_VERSION, current_events, standing_balls
from creaseline.plans.summaries import batting_summary
from creaseline.schemas import BALL_KEY, RAW_DELIVERIES
from creaseline.sources.store import Release, Store
from creaseline.sources.workspace import work_table

BATTING = "batting_summary"
BALL_VALUE_COLUMNS = [name for name in RAW_DELIVERIES.names if name not in BALL_KEY]
EVENT_VERSIONING = Versions(BALL_KEY, EVENT_VERSION)


def _apply_corrections(
    deliveries: DataFrame, events: DataFrame, corrected_keys: KeySet | None = None
) -> DataFrame:
    """Upsert events into the deliveries, replacing all rows with the same ball key. Void events delete those rows."""
    unchanged_df = (corrected_keys or KeySet(events.select(*BALL_KEY))).remove(
        deliveries
    )
    return (
        standing_balls(events).select(*RAW_DELIVERIES.names).unionByName(unchanged_df)
    )


def merged_deliveries(release: Release) -> DataFrame:
    """Return the stored deliveries with all merged corrections applied."""
    return _apply_corrections(release.read(BASE), EVENT_VERSIONING.standing(release))


def _audit_corrections(
    before_df: DataFrame, after_df: DataFrame, affected_df: DataFrame, events: DataFrame
) -> DataFrame:
    value_struct = F.struct(*BALL_VALUE_COLUMNS)
    row_counts_df = affected_df.groupBy(*affected_df.columns).agg(
        F.count("*").alias("copies")
    )
    matched_df = row_counts_df.join(
        events.select(*BALL_KEY, value_struct.alias("new_details")), BALL_KEY
    )
    audit_inputs = [
        events.select(*BALL_KEY, "is_void"),
        matched_df.select(
            *BALL_KEY, "copies", (value_struct != F.col("new_details")).alias("differs")
        ),
    ]
    is_void = F.bool_or("is_void")
    existing_count = total("copies")
    key_changes_df = (
        union_by_name(audit_inputs)
        .groupBy(*BALL_KEY)
        .agg(
            (~is_void & (existing_count == 0)).cast("int").alias("keys_inserted"),
            (~is_void & ((existing_count > 1) | F.bool_or("differs")))
            .cast("int")
            .alias("keys_changed"),
            (is_void & (existing_count > 0)).cast("int").alias("keys_deleted"),
        )
    )
    metrics_df = union_by_name(
        [
            before_df.select(
                "match_id",
                F.lit(1).alias("rows_before"),
                F.col("total_runs").alias("runs_before"),
            ),
            key_changes_df.drop("inning", "over", "ball"),
            after_df.select(
                "match_id",
                F.lit(1).alias("rows_after"),
                F.col("total_runs").alias("runs_after"),
            ),
        ]
    )
    return metrics_df.groupBy("match_id").agg(
        *[total(name).alias(name) for name in metrics_df.columns if name != "match_id"]
    )


def merge_corrections(feed: DataFrame, target: Store) -> DataFrame:
    """Merge inserts, updates and deletes into the stored deliveries and return a per-match audit against the raw data.

    Only the events are written; the base table is not rewritten. Duplicate and stale events have no effect.
    """
    release = EVENT_VERSIONING.merge(feed, target)
    raw_df = release.read(BASE)
    events = EVENT_VERSIONING.standing(release)
    corrected_keys = KeySet(events.select(*BALL_KEY))
    return _audit_corrections(
        raw_df,
        _apply_corrections(raw_df, events, corrected_keys),
        corrected_keys.keep(raw_df),
        events,
    )


def _season_partition_key(season_col: str) -> Column:
    """Hash the season into a partition key, since labels such as `1999/00` are not safe in directory names."""
    return F.xxhash64(season_col)


def store_batting_summary(
    matches: DataFrame, deliveries: DataFrame, target: Store, source_fingerprint: str
) -> None:
    """Write the batting summary partitioned by season, unless the raw tables' fingerprint is unchanged."""
    if target.current().notes.get("basis") != source_fingerprint:
        with target.draft() as draft:
            draft.write_parts(
                BATTING,
                batting_summary(matches, deliveries),
                _season_partition_key("season"),
            )
            draft.publish(basis=source_fingerprint)


def refresh_batting_summary(
    matches: DataFrame, raw_deliveries: DataFrame, feed: DataFrame, target: Store
) -> DataFrame:
    """Recompute the seasons affected by the feed and return the full summary with a `refreshed` flag.

    `feed` must contain every event since the `raw_deliveries` snapshot. Affected partitions are fully overwritten,
    so a batter with no remaining deliveries is dropped from that season. Other partitions are not rewritten.
    """
    partition_key = _season_partition_key("season_standard")
    corrected_matches = matches.join(
        feed.select("match_id").distinct(), "match_id", "left_semi"
    )
    affected_partitions = [
        key for (key,) in corrected_matches.select(partition_key).distinct().collect()
    ]
    if affected_partitions:
        season_matches = matches.filter(partition_key.isin(affected_partitions))
        events = work_table(current_events(feed), "current-events")
        season_deliveries = IdBitmap(season_matches.select("match_id")).keep(
            raw_deliveries
        )
        summary_df = batting_summary(
            season_matches, _apply_corrections(season_deliveries, events)
        )
        with target.draft(target.current()) as draft:
            draft.write_parts(
                BATTING,
                summary_df,
                _season_partition_key("season"),
                affected_partitions,
            )
            draft.publish()
    return target.read(BATTING).withColumn(
        "refreshed", _season_partition_key("season").isin(affected_partitions)
    )
