"""Write the clean tables individually, together after pre-export validation, or as CSV for downstream consumers."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from creaseline.jobs.common import InputWatch, Outcome, conclude, write_all
from creaseline.operators.duplicates import unpaired_rows
from creaseline.operators.reshape import create_literal_frame
from creaseline.parallel import in_parallel
from creaseline.plans.layers import Archive, CleanLayer
from creaseline.quality.checks import only, run_checks
from creaseline.quality.domains import text_columns
from creaseline.quality.export_gate import check_before_export
from creaseline.quality.keys import match_sides, side_checks
from creaseline.quality.reconciliation import check_schemas
from creaseline.quality.report import (
    ChecksFailed,
    Finding,
    Report,
    as_findings,
    collect_findings,
    expect,
)
from creaseline.quality.rules import match_rules
from creaseline.schemas import BIGINT, BOOLEAN, TEXT, columns
from creaseline.sources.store import DraftRelease, Store

log = logging.getLogger(__name__)

EXPORT_CHECK_SCHEMA = columns(
    check_name=TEXT, issue_count=BIGINT, status=TEXT, exported=BOOLEAN
)
CSV_EXPORT_REPORT_SCHEMA = columns(
    table_name=TEXT,
    rows_written=BIGINT,
    rows_read=BIGINT,
    column_count=BIGINT,
    null_cells=BIGINT,
    text_characters=BIGINT,
    rows_changed=BIGINT,
)


def store_clean_matches(
    archive: Archive, target: Store, strict: bool = False
) -> DataFrame:
    """Overwrite the clean match table and record the unparsed date count. If `strict`, raise on any unparsed date."""
    date_metrics = Observation()
    matches = archive.clean_matches.observe(
        date_metrics, F.count_if(F.isnull("match_date")).alias("unparsed")
    )
    with target.draft(target.current()) as draft:
        stored_df = draft.write("matches_clean", matches)
        if unparsed_count := date_metrics.get["unparsed"]:
            message = (
                f"{unparsed_count} match dates are no real day written as yyyy-MM-dd"
            )
            if strict:
                raise ChecksFailed(message)
            log.warning(message)
        draft.publish(unparsed_dates=unparsed_count)
    return stored_df


def store_clean_deliveries(archive: Archive, target: Store) -> DataFrame:
    """Overwrite the clean delivery table."""
    return target.replace("deliveries_clean", archive.clean_deliveries)


def store_clean_layer(
    clean: CleanLayer, target: Store, file_format: str = "parquet"
) -> CleanLayer:
    """Overwrite both clean tables, skipping pre-export checks so that bad data can go through full validation."""
    with target.draft() as draft:
        Report(write_all(draft, clean.tables(), file_format)).require()
        draft.publish()
    return CleanLayer.stored_in(draft)


def _check_export(exported: CleanLayer) -> list[Finding]:
    date_results = run_checks(exported.matches, only(match_rules(), "unparsed_dates"))
    key_results = run_checks(
        match_sides(exported.matches, exported.deliveries),
        only(side_checks(), "orphan_match_ids"),
    )
    return collect_findings(
        [as_findings(date_results, "read_back"), as_findings(key_results, "read_back")]
    )


def export_clean_layer(
    archive: Archive, target: Store, report_store: Store, file_format: str = "parquet"
) -> Outcome:
    """Clean both raw tables and export them if all checks pass. On failure, keep the previous export."""
    clean = archive.clean_layer
    input_watch = InputWatch(archive.spark, clean.locations)
    pre_export_findings = collect_findings(
        [as_findings(check_before_export(archive), "gate")]
    )
    report = Report(pre_export_findings)
    with target.draft() as draft:
        if report.passed:
            report += write_all(draft, clean.tables(), file_format)
            report += _check_export(CleanLayer.stored_in(draft))
        report += [input_watch.unchanged()]
        if report.passed:
            draft.publish()
    rows = [
        (finding.check_name, int(finding.actual), finding.status, report.passed)
        for finding in pre_export_findings
    ]
    return conclude(
        report_store,
        create_literal_frame(archive.spark, rows, EXPORT_CHECK_SCHEMA),
        report,
        report.passed,
    )


def _check_csv_round_trip(
    draft: DraftRelease, name: str, frame: DataFrame
) -> tuple[tuple, list[Finding]]:
    # Team and player names repeat on every delivery, so uncompressed CSV would be about 40x the input size.
    reloaded_df = draft.write(name, frame, "csv", gzip_csv=True)
    missing_count, extra_count, rows_read, null_count, char_count = unpaired_rows(
        frame,
        reloaded_df,
        rows=F.lit(1),
        nulls=sum(F.isnull(column).cast("int") for column in reloaded_df.columns),
        characters=F.length(F.concat_ws("", *text_columns(reloaded_df))),
    ).first()
    findings = [
        *check_schemas({name: reloaded_df}, {name: frame.schema}),
        expect(
            "read_back",
            f"{name}_rows_lost",
            0,
            missing_count,
            "Written rows without an equal loaded row.",
        ),
        expect(
            "read_back",
            f"{name}_rows_gained",
            0,
            extra_count,
            "Loaded rows without an equal written row.",
        ),
    ]
    return (
        name,
        frame.count(),
        rows_read,
        len(reloaded_df.columns),
        null_count,
        char_count,
        missing_count,
    ), findings


def export_clean_csv(clean: CleanLayer, target: Store, report_store: Store) -> Outcome:
    """Export both clean tables as gzipped CSV, replacing the previous export only if round-trip validation passes."""
    with target.draft() as draft:
        results = in_parallel(
            target.spark,
            [
                partial(_check_csv_round_trip, draft, *table)
                for table in clean.tables().items()
            ],
        )
        report = Report([finding for _, findings in results for finding in findings])
        if report.passed:
            draft.publish()
    summary_df = create_literal_frame(
        target.spark, [row for row, _ in results], CSV_EXPORT_REPORT_SCHEMA
    )
    return conclude(report_store, summary_df, report, report.passed)
