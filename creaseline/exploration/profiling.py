"""Schema-agnostic data profiling: table shape, null counts, cardinality and numeric distributions."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.aggregates import count_cells, total
from creaseline.functions.rates import ratio
from creaseline.operators.distributions import describe
from creaseline.operators.reshape import (
    explode_rows,
    create_literal_frame,
    alias_columns,
    union_by_name,
    value_counts,
)
from creaseline.schemas import TEXT, columns

# 2**14 registers: a sketch takes 8 KB and has a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, column count, null count and column names of each table."""
    return union_by_name(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).cast("bigint").alias("column_count"),
            count_cells(df.columns, F.isnull).alias("null_cells"),
            F.lit(", ".join(df.columns)).alias("column_names"),
        )
        for name, df in tables.items()
    )


def _count_column_values(table_name: str, df: DataFrame) -> DataFrame:
    """Count rows per column and distinct value. Columns are grouped by data type to avoid casting to string."""
    columns_by_type = defaultdict(list)
    for column, data_type in df.dtypes:
        columns_by_type[data_type].append(column)
    return union_by_name(
        value_counts(df, column_names).select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            F.isnull("value").alias("is_null"),
            "row_count",
        )
        for column_names in columns_by_type.values()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type, null statistics and exact distinct count of each column."""
    spark = next(iter(tables.values())).sparkSession
    schema_rows = [
        (name, *column) for name, df in tables.items() for column in df.dtypes
    ]
    column_metadata = create_literal_frame(
        spark, schema_rows, columns(table_name=TEXT, column_name=TEXT, data_type=TEXT)
    )

    join_keys = ["table_name", "column_name"]
    is_null = F.col("is_null")
    row_count = F.col("row_count")
    null_count = total(F.when(is_null, row_count))
    counts = (
        union_by_name(_count_column_values(name, df) for name, df in tables.items())
        .groupBy(*join_keys)
        .agg(
            total(F.when(~is_null, row_count)).alias("non_null_rows"),
            null_count.alias("missing_rows"),
            ratio(null_count, F.sum(row_count), 100).alias("missing_percent"),
            F.count_if(~is_null).alias("distinct_values"),
        )
    )
    return column_metadata.join(counts, join_keys, "left").fillna(
        0, ["non_null_rows", "missing_rows", "distinct_values"]
    )


def missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the columns that contain nulls, ordered by descending null count within each table.

    This is much cheaper than a full profile because no column values are shuffled.
    """
    null_counts = union_by_name(
        df.agg(
            F.count("*").alias("_rows"),
            *[F.count(column).alias(column) for column in df.columns]
        ).select(
            "_rows",
            explode_rows(
                {
                    "table_name": name,
                    "column_name": column,
                    "missing_rows": F.col("_rows") - F.col(column),
                }
                for column in df.columns
            ),
        )
        for name, df in tables.items()
    )
    columns_with_nulls = null_counts.filter(F.col("missing_rows") > 0)
    null_stats = columns_with_nulls.withColumn(
        "missing_percent", ratio(F.col("missing_rows"), F.col("_rows"), 100)
    ).drop("_rows")
    return null_stats.orderBy("table_name", F.desc("missing_rows"), "column_name")


def describe_measures(
    sources: Sequence[tuple[DataFrame, Mapping[str, Column]]],
) -> DataFrame:
    """Compute count, mean, dispersion and exact quartiles for the named measure expressions of each DataFrame."""
    counts = union_by_name(
        value_counts(
            df.select(*alias_columns(measures)), list(measures)
        ).withColumnRenamed("column_name", "measure")
        for df, measures in sources
    )
    measure_rows = [(name,) for _, measures in sources for name in measures]
    all_measures = create_literal_frame(
        counts.sparkSession, measure_rows, columns(measure=TEXT)
    )
    summary_stats = describe(counts, ["measure"], "value", weight="row_count")
    return all_measures.join(summary_stats, "measure", "left").fillna(
        0, ["value_count"]
    )


def hash_columns(*column_names: str) -> Column:
    """Hash columns of any type into a single 64-bit sketch input. The result is null if any column is null."""
    return F.when(
        reduce(and_, map(F.isnotnull, column_names)), F.xxhash64(*column_names)
    )


def estimate_cardinality(
    df: DataFrame, composite_keys: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Estimate the distinct count of each column and named composite key using HyperLogLog.

    This requires one scan and shuffles only a few sketches per task, regardless of cardinality.
    """
    column_groups = {name: [name] for name in df.columns} | dict(composite_keys or {})
    # Hash in a separate projection to use codegen. Inside the sketch aggregates it is interpreted and twice as slow.
    hashes = df.select(
        *[
            hash_columns(*column_names).alias(name)
            for name, column_names in column_groups.items()
        ]
    )
    estimates = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("non_null_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg(name, SKETCH_PRECISION)).alias(
                "distinct_estimate"
            ),
        )
        for name in column_groups
    ]
    return hashes.agg(F.array(*estimates).alias("estimates")).select(
        F.inline("estimates")
    )
