"""Verify the raw tables against baseline fingerprints and report which matches differ."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.jobs.common import Outcome
from creaseline.operators.reshape import union_by_name
from creaseline.quality.report import Report, expect
from creaseline.sources.fingerprints import row_digest, modular_sum
from creaseline.sources.inputs import InputFolder
from creaseline.sources.store import Store

MATCH_ID_COLUMNS = {"raw_matches": "id", "raw_deliveries": "match_id"}
CURRENT = "fingerprints"
BASELINE = "baseline"
DIFFERENCES = "differences"
FINGERPRINT_KEY = ["table_name", "match_id"]


def match_fingerprints(inputs: InputFolder) -> DataFrame:
    """Compute the `row_count` and content `fingerprint` per match ID for each raw table."""
    digest_dfs = []
    for name, match_id_col in MATCH_ID_COLUMNS.items():
        df = inputs.table(name)
        digest_dfs.append(
            df.select(F.lit(name), match_id_col, row_digest(df.columns)).toDF(
                *FINGERPRINT_KEY, "number"
            )
        )
    return (
        union_by_name(digest_dfs)
        .groupBy(*FINGERPRINT_KEY)
        .agg(
            F.count("*").alias("row_count"), modular_sum("number").alias("fingerprint")
        )
    )


def table_fingerprints(match_fingerprints_df: DataFrame) -> dict[str, int]:
    """Aggregate match fingerprints into one fingerprint per non-empty raw table."""
    return dict(
        match_fingerprints_df.groupBy("table_name")
        .agg(modular_sum("fingerprint"))
        .collect()
    )


def _diff_fingerprints(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    value_struct = F.struct("row_count", "fingerprint")
    joined_df = baseline_df.select(*FINGERPRINT_KEY, value_struct.alias("old")).join(
        current_df.select(*FINGERPRINT_KEY, value_struct.alias("new")),
        FINGERPRINT_KEY,
        "full",
    )
    change_type = (
        F.when(F.isnull("old"), "new")
        .when(F.isnull("new"), "missing")
        .otherwise("changed")
    )
    return joined_df.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *FINGERPRINT_KEY, change_type.alias("difference")
    )


def fingerprint_raw_tables(
    inputs: InputFolder, target: Store, update_baseline: bool = False
) -> Outcome:
    """Write the current fingerprints, saving them as the baseline on the first run or if `update_baseline` is set.

    Other runs write changed, new and missing matches to the `differences` table and report a failure if there are any.
    """
    with target.draft(target.current()) as draft:
        current_df = draft.write(CURRENT, match_fingerprints(inputs))
        if update_baseline or BASELINE not in draft.tables:
            draft.tables[BASELINE] = draft.tables[CURRENT]
        diff_df = draft.write(
            DIFFERENCES, _diff_fingerprints(draft.read(BASELINE), current_df)
        )
        draft.publish()
    change_counts = dict(diff_df.groupBy("difference").count().collect())
    explanation = f"The table {DIFFERENCES} lists them."
    change_types = ("changed", "new", "missing")
    report = Report(
        [
            expect(
                "baseline",
                f"{change_type}_matches",
                0,
                change_counts.get(change_type, 0),
                explanation,
            )
            for change_type in change_types
        ]
    )
    fingerprints_by_table = table_fingerprints(current_df)
    table_fingerprint = F.coalesce(
        *[
            F.when(F.col("table_name") == name, fingerprints_by_table.get(name, 0))
            for name in MATCH_ID_COLUMNS
        ]
    )
    return Outcome(
        current_df.withColumn("table_fingerprint", table_fingerprint.cast("bigint")),
        report,
        published=True,
    )
