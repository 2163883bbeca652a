"""Command-line interface. A command exits with status 1 if any of its checks fail."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import cached_property, partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from creaseline.analysis import catalog
from creaseline.analysis.thresholds import Thresholds
from creaseline.dashboard.filters import Filters
from creaseline.jobs import (
    analyze,
    clean,
    export,
    extracts,
    ingest,
    integrity,
    publish,
    quarantine,
    refresh,
    republish,
    snapshot,
    summarize,
    validate,
)
from creaseline.jobs.common import Outcome
from creaseline.plans.database import Database
from creaseline.plans.layers import Archive, CleanLayer, Summaries, SummaryTables
from creaseline.quality.checks import PASS
from creaseline.quality.report import NO_BASELINE, Baseline, ChecksFailed
from creaseline.queries import QUERIES_BY_AREA, QUERIES
from creaseline.session import build_session
from creaseline.sources.outputs import OutputStores
from creaseline.sources.store import Release, Store

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 40
HANDLED_ERRORS = (
    ChecksFailed,
    publish.UnexpectedObjects,
    FileNotFoundError,
    FileExistsError,
    ValueError,
    PySparkException,
)


class Commands:
    """Subcommand handlers. Each public method's docstring is used as the command's help text."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self._spark = spark
        self._options = options
        self._outputs = OutputStores(spark, options.output)
        self._reports = self._outputs.reports(options.command)

    @cached_property
    def _archive(self) -> Archive:
        return Archive(self._spark, self._options.input)

    def _source(self, store: Store) -> Release:
        return (
            self._outputs.database if self._options.from_database else store
        ).current()

    def _clean_layer(self) -> CleanLayer:
        return CleanLayer.stored_in(self._source(self._outputs.clean))

    def _filtered_summaries(self) -> Summaries:
        summaries = SummaryTables.stored_in(self._source(self._outputs.summaries))
        return Filters(**dict(self._options.only)).apply(summaries)

    def _limits(self) -> Thresholds:
        return Thresholds(**dict(self._options.set))

    def _baseline(self) -> Baseline:
        return (
            Baseline.read(self._spark, self._options.baseline)
            if self._options.baseline
            else NO_BASELINE
        )

    def refresh(self) -> DataFrame:
        """Run a resumable full refresh from the raw tables to the published database, excluding invalid matches."""
        return refresh.full_refresh(
            self._archive, self._outputs.staging, self._outputs.database
        )

    def ingest(self) -> DataFrame:
        """Load a directory of CSV files into a typed table by header name, quarantining malformed rows."""
        dataset = self._options.dataset
        return ingest.ingest_folder(
            self._options.input, dataset, self._outputs.ingested(dataset)
        )

    def upsert(self) -> DataFrame:
        """Upsert updated and late-arriving match rows into the stored match table."""
        return QUERIES["upsert_matches"](
            self._spark, self._options.input, self._options.output
        )

    def correct(self) -> DataFrame:
        """Merge the feed's inserts, updates and deletes into the stored delivery table."""
        return QUERIES["merge_delivery_corrections"](
            self._spark, self._options.input, self._options.output
        )

    def snapshot(self) -> DataFrame:
        """Write a snapshot of all ingested, updated and corrected data as a new input directory."""
        return snapshot.take_snapshot(
            self._archive.inputs, self._outputs, self._options.folder
        )

    def republish(self) -> Outcome:
        """Publish a new release from the corrected data and list the changed summary rows."""
        return republish.republish(self._archive, self._outputs)

    def fingerprint(self) -> Outcome:
        """Compare per-match fingerprints of the raw tables with the stored baseline."""
        return integrity.fingerprint_raw_tables(
            self._archive.inputs, self._outputs.fingerprints, self._options.accept
        )

    def quarantine(self) -> Outcome:
        """Split the raw tables into valid and quarantined matches, with rejection reasons."""
        return quarantine.quarantine_bad_matches(
            self._archive, self._outputs.quarantine
        )

    def clean(self) -> Outcome | DataFrame:
        """Clean both raw tables and store them if every check passes."""
        target = self._outputs.clean
        file_format = self._options.format
        if self._options.unchecked:
            return clean.store_clean_layer(
                self._archive.clean_layer, target, file_format
            ).matches
        return clean.export_clean_layer(
            self._archive, target, self._reports, file_format
        )

    def validate(self) -> Outcome:
        """Run all data quality checks on the raw tables and the stored clean tables."""
        return validate.validate_clean_layer(
            self._archive, self._clean_layer(), self._reports, self._baseline()
        )

    def handover(self) -> Outcome:
        """Export the stored clean tables as gzipped CSV and verify a lossless round trip."""
        return clean.export_clean_csv(
            self._clean_layer(), self._outputs.handover, self._reports
        )

    def summarize(self) -> Outcome | DataFrame:
        """Build the five summaries from the stored clean tables and store them if they reconcile."""
        target = self._outputs.summaries
        file_format = self._options.format
        if self._options.unchecked:
            return summarize.store_summaries(
                self._clean_layer(), target, file_format
            ).read("match_summary")
        return summarize.build_summary_tables(
            self._clean_layer(), target, self._reports, file_format
        )

    def publish(self) -> Outcome:
        """Replace the published database with the stored summaries, if they are valid and all analyses run."""
        summaries = SummaryTables.stored_in(self._outputs.summaries.current())
        database = self._outputs.database
        return publish.publish_database(
            summaries, database, self._reports, self._baseline()
        )

    def readiness(self) -> Outcome:
        """Check that the stored summaries are ready to serve dashboards."""
        release = self._source(self._outputs.summaries)
        return summarize.check_serving_readiness(
            release, self._clean_layer(), self._reports, self._baseline()
        )

    def analyze(self) -> Outcome:
        """Run analyses on the stored summaries by name or topic. Defaults to all standard analyses."""
        analyses = catalog.select_analyses(self._options.query, self._options.topic)
        tables = self._filtered_summaries()
        target = self._outputs.analyses
        return analyze.run_analyses(
            tables,
            target,
            self._reports,
            analyses,
            self._limits(),
            self._options.format,
        )

    def extracts(self) -> DataFrame:
        """Write all dashboard extracts from the stored summaries."""
        tables = self._filtered_summaries()
        return extracts.write_extracts(
            tables, self._outputs.extracts, self._limits(), self._options.format
        )

    def tables(self) -> DataFrame:
        """List the tables and views of the published database."""
        return Database(self._outputs.database.current()).objects()

    def sql(self) -> DataFrame:
        """Run a Spark SQL query on the published database, store the full result and show the first rows."""
        options = self._options
        database = Database(self._outputs.database.current())
        return export.export_sql_result(
            options.statement,
            database,
            self._outputs.results,
            options.table,
            options.format,
            options.numeric_booleans,
        )

    def stream(self) -> DataFrame:
        """Process the live feed, resuming from the last checkpoint."""
        return QUERIES[self._options.job](
            self._spark, self._options.input, self._options.output, self._options.every
        )

    def run(self) -> Outcome | DataFrame:
        """Run a registered query (see `list`) on the input directory and store its result."""
        query = inspect.unwrap(QUERIES[self._options.name])
        if "output_dir" in inspect.signature(query).parameters:
            return query(self._spark, self._options.input, self._options.output)
        result = query(self._spark, self._options.input)
        return self._outputs.results.replace(
            self._options.name, result, self._options.format
        )


def _parse_setting_override(settings: type, text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    field_types = {setting.name: setting.type for setting in fields(settings)}
    if name not in field_types:
        raise argparse.ArgumentTypeError(f"{name} is none of {', '.join(field_types)}")
    return name, field_types[name](value)


def _repeatable_option(
    arg_type: Callable[[str], object], metavar: str, help_text: str, **kwargs
) -> dict:
    return dict(
        action="append",
        default=[],
        type=arg_type,
        metavar=metavar,
        help=f"{help_text}; may be repeated",
        **kwargs,
    )


ARGUMENTS = {
    "name": dict(choices=QUERIES, metavar="NAME", help="the query"),
    "job": dict(choices=QUERIES_BY_AREA["streaming"]),
    "dataset": dict(choices=ingest.FILE_KINDS),
    "folder": dict(help="where to write; it must be new or empty"),
    "statement": dict(help="the query's text"),
    "--input": dict(required=True, metavar="FOLDER", help="the folder to read"),
    "--format": dict(
        choices=["parquet", "csv"],
        default="parquet",
        help="the format of the written tables",
    ),
    "--table": dict(
        default="sql_result", metavar="NAME", help="the name of the stored result"
    ),
    "--numeric-booleans": dict(
        action="store_true", help="write 1 for true and 0 for false"
    ),
    "--accept": dict(action="store_true", help="make the present content the baseline"),
    "--unchecked": dict(
        action="store_true", help="store the tables without checking them first"
    ),
    "--from-database": dict(
        action="store_true", help="read the stored tables from the published database"
    ),
    "--baseline": dict(
        metavar="FILE", help="a JSON file with figures that the data must have"
    ),
    "--every": dict(
        metavar="INTERVAL",
        help="keep running, with a batch every so often, such as '30 seconds'",
    ),
    "--query": _repeatable_option(
        str, "NAME", "an analysis to run", choices=catalog.ANALYSES
    ),
    "--topic": _repeatable_option(
        str, "TOPIC", f"one of {', '.join(catalog.TOPICS)}", choices=catalog.TOPICS
    ),
    "--set": _repeatable_option(
        partial(_parse_setting_override, Thresholds),
        "THRESHOLD=NUMBER",
        "a list length or minimum sample",
    ),
    "--only": _repeatable_option(
        partial(_parse_setting_override, Filters),
        "FILTER=VALUE",
        "a filter such as season=2014",
    ),
}

COMMAND_ARGUMENTS = {
    "refresh": ["--input"],
    "ingest": ["dataset", "--input"],
    "upsert": ["--input"],
    "correct": ["--input"],
    "snapshot": ["folder", "--input"],
    "republish": ["--input"],
    "fingerprint": ["--input", "--accept"],
    "quarantine": ["--input"],
    "clean": ["--input", "--unchecked", "--format"],
    "validate": ["--input", "--from-database", "--baseline"],
    "handover": ["--from-database"],
    "summarize": ["--from-database", "--unchecked", "--format"],
    "publish": ["--baseline"],
    "readiness": ["--from-database", "--baseline"],
    "analyze": ["--query", "--topic", "--set", "--only", "--from-database", "--format"],
    "extracts": ["--set", "--only", "--from-database", "--format"],
    "tables": [],
    "sql": ["statement", "--table", "--format", "--numeric-booleans"],
    "stream": ["job", "--input", "--every"],
    "run": ["name", "--input", "--format"],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="creaseline", description="Ball-by-ball cricket analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List every query with its purpose.")
    for name, arguments in COMMAND_ARGUMENTS.items():
        help_text = getattr(Commands, name).__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
        subparser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="where all jobs keep their tables",
        )
        subparser.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine, with so many cores",
        )
    return parser


def _list_queries() -> None:
    for area, queries in QUERIES_BY_AREA.items():
        print(f"{area}:")
        for name, query in queries.items():
            print(f"  {name}: {query.__doc__}")


def _print_outcome(outcome: Outcome | DataFrame) -> bool:
    """Print the first result rows and any non-passing findings. Return whether the checks passed."""
    if isinstance(outcome, DataFrame):
        outcome = Outcome(outcome)
    outcome.result.show(MAX_DISPLAY_ROWS, truncate=40)
    for finding in outcome.report.findings:
        if finding.status != PASS:
            print(finding)
    return outcome.report.passed


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    commands = Commands(
        SparkSession.getActiveSession() or build_session(options.local), options
    )
    try:
        return 0 if _print_outcome(getattr(commands, options.command)()) else 1
    except HANDLED_ERRORS as error:
        log.error("%s", error)
        return 1
