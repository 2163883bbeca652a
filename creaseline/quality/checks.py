"""Define and run data quality checks. All checks on a DataFrame share one aggregation, so it is scanned once."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.aggregates import total
from creaseline.operators.reshape import explode_rows

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"


@dataclass(frozen=True)
class Check:
    """An aggregate expression that counts issues, with a description and the severity to report if any are found."""

    issues: Column
    explanation: str
    severity: str = FAIL


def row_count_check(condition: Column, explanation: str, severity: str = FAIL) -> Check:
    """Create a check that counts rows matching the condition."""
    return Check(F.count_if(condition), explanation, severity)


def status(is_valid: Column, severity: str = FAIL) -> Column:
    """Return PASS where `is_valid` is true, otherwise `severity`."""
    return F.when(is_valid, PASS).otherwise(severity)


def run_checks(df: DataFrame, checks: Mapping[str, Check]) -> DataFrame:
    """Return one row per check with `check_name`, `issue_count`, `status` and `explanation`."""
    counts = df.agg(
        *[check.issues.cast("bigint").alias(name) for name, check in checks.items()]
    )
    return counts.select(
        explode_rows(
            {
                "check_name": name,
                "issue_count": F.col(name),
                "status": status(F.col(name) == 0, check.severity),
                "explanation": check.explanation,
            }
            for name, check in checks.items()
        )
    )


def check_unique(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Return one result row counting duplicates, excluding the first row of each key. Nulls compare as equal."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_copies"))
    key_label = "all columns" if list(keys) == df.columns else ", ".join(keys)
    return run_checks(
        key_counts,
        {
            name: Check(
                total(F.col("_copies") - 1), f"Rows that repeat another in {key_label}."
            )
        },
    )


def only(checks: Mapping[str, Check], *names: str) -> dict[str, Check]:
    """Select a subset of checks by name."""
    return {name: checks[name] for name in names}
