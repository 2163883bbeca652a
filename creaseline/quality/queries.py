"""Standalone queries that each run one group of data quality checks on an input folder."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.operators.joins import require_unique
from creaseline.operators.reshape import union_by_name
from creaseline.plans.cleaning import standardize_places
from creaseline.plans.layers import RAW_TABLE_NAMES, Archive
from creaseline.quality import data_loss, domains, labels, rules, scorecards
from creaseline.quality.checks import run_checks
from creaseline.schemas import BALL_KEY
from creaseline.sources.inputs import InputFolder


def check_label_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every string column of both raw tables for blanks and values outside the allowed domain."""
    inputs = InputFolder(spark, data_dir)
    return domains.check_label_domains(
        {name: inputs.table(name) for name in RAW_TABLE_NAMES},
        inputs.table("allowed_labels"),
    )


def check_match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each match's teams, outcome, margin, date and season are consistent."""
    return run_checks(Archive(spark, data_dir).fixtures, rules.match_rules()).drop(
        "explanation"
    )


def check_delivery_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivery's runs, wicket details, fielder and teams are consistent."""
    return run_checks(
        Archive(spark, data_dir).clean_deliveries, rules.delivery_rules()
    ).drop("explanation")


def check_standard_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that cleaning applied exactly the approved aliases and city fills, and that no outdated names remain."""
    archive = Archive(spark, data_dir)
    results = labels.check_standard_labels(
        archive.clean_matches, archive.clean_deliveries, archive.rules
    )
    return results.drop("explanation")


def reconcile_raw_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw and clean tables to detect data loss and measure label consolidation."""
    archive = Archive(spark, data_dir)
    return data_loss.reconcile(
        archive.raw_matches,
        archive.raw_deliveries,
        archive.clean_matches,
        archive.clean_deliveries,
    )


def check_chase_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each recorded chase target with the first-innings total."""
    archive = Archive(spark, data_dir)
    return scorecards.reconcile_chase_targets(
        archive.dated_matches, archive.raw_deliveries
    )


def check_result_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each recorded result and margin with the values recomputed from deliveries."""
    archive = Archive(spark, data_dir)
    return scorecards.reconcile_results(archive.dated_matches, archive.raw_deliveries)


def irregular_overs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overs that are too short, too long or follow a gap, which suggests missing or duplicate deliveries."""
    return scorecards.irregular_overs(Archive(spark, data_dir).raw_deliveries)


def venues_in_many_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return venues that map to more than one city after cleaning."""
    archive = Archive(spark, data_dir)
    return labels.venues_in_multiple_cities(
        standardize_places(archive.raw_matches, archive.rules)
    )
