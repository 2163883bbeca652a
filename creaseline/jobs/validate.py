"""Validate the stored clean tables against the raw tables without modifying either."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.jobs.common import Outcome, conclude
from creaseline.jobs.integrity import match_fingerprints, table_fingerprints
from creaseline.operators.reshape import coerce_to_schema
from creaseline.parallel import in_parallel
from creaseline.plans.layers import RAW_TABLE_NAMES, Archive, CleanLayer
from creaseline.quality import data_loss, rules, scorecards
from creaseline.quality.checks import Check, row_count_check, run_checks
from creaseline.quality.coverage import coverage_metrics
from creaseline.quality.domains import find_domain_violations, summarize_labels
from creaseline.quality.keys import check_keys
from creaseline.quality.labels import check_standard_labels
from creaseline.quality.reconciliation import check_schemas
from creaseline.quality.report import (
    NO_BASELINE,
    Baseline,
    Finding,
    Report,
    as_findings,
    collect_findings,
    compare_with_baseline,
    tally,
)
from creaseline.schemas import CLEAN_TABLES
from creaseline.sources.fingerprints import file_digests
from creaseline.sources.store import Store
from creaseline.sources.workspace import work_table

SUMMARY_CATEGORIES = ["domains", "keys", "matches", "deliveries", "labels", "data_loss"]


def _domain_findings(
    raw_tables: dict[str, DataFrame], violations_df: DataFrame
) -> DataFrame:
    violation_summary = F.concat_ws(
        ", ",
        F.format_string("%d blank, %d unknown", "blank_rows", "unknown_rows"),
        F.concat(F.lit("such as "), "unknown_labels"),
        F.concat(F.lit("never "), "unseen_labels"),
    )
    return summarize_labels(raw_tables, violations_df, quote=F.min).select(
        F.lit("domains").alias("category"),
        F.concat_ws(".", "table_name", "column_name").alias("check_name"),
        F.lit("0 blank, 0 unknown").alias("expected"),
        violation_summary.alias("actual"),
        "status",
        F.lit(
            "Text must not be blank, and must be a documented value where there are any."
        ).alias("explanation"),
    )


def _data_loss_findings(
    archive: Archive, matches: DataFrame, deliveries: DataFrame
) -> DataFrame:
    is_consolidated_metric = F.col("measure").isin(data_loss.CONSOLIDATED_METRICS)
    return data_loss.reconcile(
        archive.raw_matches, archive.raw_deliveries, matches, deliveries
    ).select(
        F.lit("data_loss").alias("category"),
        F.col("measure").alias("check_name"),
        F.col("before_count").cast("string").alias("expected"),
        F.col("after_count").cast("string").alias("actual"),
        "status",
        F.when(is_consolidated_metric, "Cleaning may reduce this.")
        .otherwise("Cleaning must lose nothing.")
        .alias("explanation"),
    )


def _row_findings(
    df: DataFrame,
    category: str,
    base_checks: dict[str, Check],
    derived_checks: dict[str, Check],
) -> DataFrame:
    findings = as_findings(run_checks(df, base_checks | derived_checks), category)
    return findings.withColumn(
        "category",
        F.when(F.col("check_name").isin(*derived_checks), "derived").otherwise(
            category
        ),
    )


def _check_baseline(
    archive: Archive, matches: DataFrame, deliveries: DataFrame, baseline: Baseline
) -> list[Finding]:
    findings = []
    if baseline.clean:
        findings += compare_with_baseline(
            baseline.clean, coverage_metrics(matches, deliveries)
        )
    if baseline.files:
        digests_df = file_digests(
            archive.spark, [archive.inputs.location(name) for name in RAW_TABLE_NAMES]
        )
        relative_path = F.regexp_extract(
            "path",
            rf".*/((?:{'|'.join(RAW_TABLE_NAMES)})\.(?:parquet|csv)(?:/.*)?)$",
            1,
        )
        actual_digests_df = digests_df.filter(
            relative_path.isin(*baseline.files)
        ).select(relative_path, "sha256")
        expected_digests = {
            name: digest.lower() for name, digest in baseline.files.items()
        }
        findings += compare_with_baseline(
            expected_digests, dict(actual_digests_df.collect())
        )
    if baseline.tables:
        findings += compare_with_baseline(
            baseline.tables, table_fingerprints(match_fingerprints(archive.inputs))
        )
    return findings


def _run_check_group(group: Callable[[], DataFrame]) -> list[Finding]:
    return collect_findings([group()])


def validate_clean_layer(
    archive: Archive,
    clean_layer: CleanLayer,
    report_store: Store,
    baseline: Baseline = NO_BASELINE,
) -> Outcome:
    """Run all checks, write the report, and count passes, warnings and failures in the six summary categories.

    Schema, derived column, chase target and baseline checks are reported but excluded from the summary counts.
    A failure in any category makes `report.passed` false. Domain findings include one sample label; the
    `offending_labels` table lists all violations.
    """
    report = Report(check_schemas(clean_layer.tables(), CLEAN_TABLES))
    # Missing columns and type mismatches are reported by the schema check and must not block the other checks.
    matches, deliveries = (
        coerce_to_schema(df, CLEAN_TABLES[name])
        for name, df in clean_layer.tables().items()
    )
    target_checks = {
        "wrong_targets": row_count_check(
            ~F.col("agrees"), "A target is not the first innings' runs plus one."
        )
    }
    raw_tables = {name: archive.inputs.table(name) for name in RAW_TABLE_NAMES}
    violations_df = work_table(
        find_domain_violations(raw_tables, archive.inputs.table("allowed_labels")),
        "labels",
    )
    check_groups = [
        lambda: _data_loss_findings(archive, matches, deliveries),
        lambda: as_findings(
            check_keys(
                archive.raw_matches, archive.raw_deliveries, matches, deliveries
            ),
            "keys",
        ),
        lambda: _domain_findings(raw_tables, violations_df),
        lambda: as_findings(
            check_standard_labels(matches, deliveries, archive.rules), "labels"
        ),
        lambda: _row_findings(
            matches, "matches", rules.match_rules(), rules.derived_match_rules()
        ),
        lambda: _row_findings(
            deliveries,
            "deliveries",
            rules.delivery_rules(),
            rules.derived_delivery_rules(),
        ),
        lambda: as_findings(
            run_checks(
                scorecards.reconcile_chase_targets(matches, deliveries), target_checks
            ),
            "targets",
        ),
    ]
    for findings in in_parallel(
        archive.spark, [partial(_run_check_group, group) for group in check_groups]
    ):
        report += findings
    report += _check_baseline(archive, matches, deliveries, baseline)
    summary_findings_df = report.to_frame(archive.spark).filter(
        F.col("category").isin(SUMMARY_CATEGORIES)
    )
    return conclude(
        report_store,
        tally(summary_findings_df),
        report,
        details={"offending_labels": violations_df},
    )
