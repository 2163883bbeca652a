"""Helpers for unpivoting and unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_rows(
    rows: Iterable[Mapping[str, Column | str | int | bool | None]],
) -> Column:
    """Return a generator column that emits one row per mapping for each input row. Python values become literals."""
    return F.inline(
        F.array(
            *[
                F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )


def aggregate_metrics(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    """Compute table-level counts and sums in a single scan, returning (`figure`, `amount`) rows."""
    totals = df.agg(
        F.array(*[expr.cast("bigint") for expr in aggregates.values()]).alias("amounts")
    )
    metrics_map = F.map_from_arrays(F.lit(list(aggregates)), "amounts")
    return totals.select(F.explode(metrics_map).alias("figure", "amount"))


def collect_metrics(dfs: Iterable[DataFrame]) -> dict[str, int]:
    """Collect `aggregate_metrics` results in one action. The row count is independent of the input size."""
    return dict(union_by_name(dfs).collect())


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_name`, `value` and `row_count` for each value, including null. The columns must share a type."""
    melted = df.select(F.posexplode(F.array(*columns)).alias("position", "value"))
    counts = melted.groupBy("position", "value").agg(F.count("*").alias("row_count"))
    return counts.select(
        F.lit(list(columns))[F.col("position")].alias("column_name"),
        "value",
        "row_count",
    )


def create_literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python tuples, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def coerce_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema. Missing columns and failed casts become null."""
    input_cols = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in input_cols else F.lit(None))
            .try_cast(f.dataType)
            .alias(f.name)
            for f in schema
        ]
    )
