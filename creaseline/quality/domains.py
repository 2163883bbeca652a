"""Validate string columns against their allowed values."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.aggregates import total
from creaseline.functions.text import is_blank, trimmed
from creaseline.operators.reshape import union_by_name, value_counts
from creaseline.quality.checks import status

# Fields that must be non-null and contain every allowed value at least once.
EXHAUSTIVE_FIELDS = ("season", "toss_decision", "super_over")

COLUMN_KEY = ["table_name", "column_name"]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the DataFrame's string columns."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def _count_blanks(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count_if(is_blank(F.col(name))).alias("blank_rows"),
            F.count_if(F.isnull(name)).alias("null_rows"),
        )
        for name in text_columns(df)
    ]
    return df.agg(F.array(*column_stats).alias("per_column")).select(
        F.inline("per_column")
    )


def _count_label_occurrences(
    table_name: str, df: DataFrame, allowed_df: DataFrame, fields: list[str]
) -> DataFrame:
    """Union the allowed values with the observed value counts for the table's string columns in `fields`."""
    domain_columns = [name for name in text_columns(df) if name in fields]
    count_dfs = [allowed_df.filter(F.col("column_name").isin(domain_columns))]
    if domain_columns:
        normalized_df = (
            df.withColumn("season", trimmed(F.col("season")))
            if "season" in domain_columns
            else df
        )
        count_dfs.append(
            value_counts(normalized_df, domain_columns).filter(F.isnotnull("value"))
        )
    return union_by_name(count_dfs).withColumn("table_name", F.lit(table_name))


def every_label(label: Column) -> Column:
    """Collect all labels in a group into an array sorted in ascending order."""
    return F.sort_array(F.collect_list(label))


def find_domain_violations(
    tables: Mapping[str, DataFrame], allowed_labels: DataFrame
) -> DataFrame:
    """Return unknown values and unused allowed values, with their `row_count`, for columns with a defined domain."""
    column_names = [name for df in tables.values() for name in text_columns(df)]
    allowed_df = allowed_labels.filter(F.col("field_name").isin(column_names)).select(
        F.col("field_name").alias("column_name"),
        F.col("allowed_label").alias("value"),
        F.lit(0).alias("row_count"),
        F.lit(True).alias("allowed"),
    )
    # Collects at most one name per string column, and avoids counting values in free-text columns like player names.
    fields = allowed_df.agg(F.collect_set("column_name")).first()[0]

    occurrences = union_by_name(
        _count_label_occurrences(name, df, allowed_df, fields)
        for name, df in tables.items()
    )
    label_counts = occurrences.groupBy(*COLUMN_KEY, "value").agg(
        F.sum("row_count").alias("row_count"),
        (F.count("allowed") == 0).alias("unknown"),
    )
    return label_counts.filter(F.col("unknown") | (F.col("row_count") == 0))


def check_label_domains(
    tables: Mapping[str, DataFrame], allowed_labels: DataFrame
) -> DataFrame:
    """Report blank counts for every string column, plus unknown and unused values where a domain is defined."""
    return summarize_labels(
        tables, find_domain_violations(tables, allowed_labels), every_label
    )


def summarize_labels(
    tables: Mapping[str, DataFrame],
    violations: DataFrame,
    quote: Callable[[Column], Column],
) -> DataFrame:
    """Summarize `find_domain_violations` output per string column. `quote` aggregates the labels to report."""
    is_unknown = F.col("unknown")
    value = F.col("value")
    row_count = F.col("row_count")
    combined_df = union_by_name(
        [*[_count_blanks(name, df) for name, df in tables.items()], violations]
    )
    column_stats = combined_df.groupBy(*COLUMN_KEY).agg(
        F.sum("blank_rows").alias("blank_rows"),
        F.sum("null_rows").alias("null_rows"),
        total(F.when(is_unknown, row_count)).alias("unknown_rows"),
        quote(F.when(is_unknown, value)).alias("unknown_labels"),
        quote(F.when(row_count == 0, value)).alias("unseen_labels"),
        F.count_if(row_count == 0).alias("unseen_count"),
    )
    has_invalid_rows = F.greatest("blank_rows", "unknown_rows") > 0
    is_incomplete = F.col("column_name").isin(*EXHAUSTIVE_FIELDS) & (
        F.greatest("unseen_count", "null_rows") > 0
    )
    return column_stats.withColumn(
        "status", status(~has_invalid_rows & ~is_incomplete)
    ).drop("null_rows", "unseen_count")
