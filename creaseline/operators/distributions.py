"""Exact descriptive statistics, computed from value frequencies."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.operators.joins import attach
from creaseline.operators.ranking import add_preceding_weight
from creaseline.operators.reshape import create_literal_frame, alias_columns
from creaseline.schemas import BIGINT, DOUBLE, TEXT, columns
from creaseline.sources.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and interpolated quartiles for each group.

    Nulls and NaN are ignored, and groups without values are omitted. `weight` names an optional frequency weight
    column. Spark's built-in exact percentile would hold all of a group's distinct values in one task's memory.
    """
    value = F.col("_value")
    frequency = F.col("_copies")
    count = F.col("value_count")
    mean = F.col("mean")
    valid_df = df.withColumn("_value", F.col(value_col).cast("double")).filter(
        value.isNotNull() & ~F.isnan(value)
    )
    frequencies = materialize(
        valid_df.groupBy(*group_cols, "_value").agg(
            F.sum(weight or F.lit(1)).alias("_copies")
        )
    )
    totals = frequencies.groupBy(*group_cols).agg(
        F.sum(frequency).alias("value_count"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
    )
    cumulative = add_preceding_weight(
        frequencies, group_cols, ["_value"], "_copies", "_larger"
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(count - F.col("_larger") > position, value))

    def quantile(probability: float) -> Column:
        position = (count - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return F.when(lower == upper, lower).otherwise(
            lower + (upper - lower) * (position - F.floor(position))
        )

    statistics = {
        "std_dev": F.sqrt(
            F.try_divide(F.sum(frequency * F.pow(value - mean, 2)), count - 1)
        ),
        "minimum": F.min(value),
        **{name: quantile(probability) for name, probability in QUARTILES.items()},
        "maximum": F.max(value),
    }
    return (
        attach(cumulative, totals, group_cols)
        .groupBy(*group_cols, "value_count", "mean")
        .agg(*alias_columns(statistics))
    )


def _ceil_to_double(edge: Fraction) -> float:
    nearest = float(edge)
    return nearest if nearest >= edge else math.nextafter(nearest, math.inf)


def _equal_width_edges(low: float, high: float, num_bins: int) -> list[Fraction]:
    padding = Fraction(1, 2) if low == high else 0
    first = Fraction(low) - padding
    last = Fraction(high) + padding
    return [first + (last - first) * i / num_bins for i in range(num_bins + 1)]


def _bin_number(value: Column, edges: Sequence[Fraction]) -> Column:
    starts = F.lit([_ceil_to_double(edge) for edge in edges[:-1]])
    return F.array_size(F.filter(starts, lambda start: start <= value))


def histogram(
    df: DataFrame, group_col: str, labels: Sequence[str], value_col: str, num_bins: int
) -> DataFrame:
    """Count finite values in `num_bins` equal-width bins for each of the `labels` in `group_col`, including empty bins.

    Bin edges are exact fractions, so rounding cannot put a boundary value in the wrong bin.
    """
    value = F.col(value_col).cast("double")
    valid_df = df.filter(F.col(group_col).isin(*labels) & (F.abs(value) < math.inf))
    bounds = valid_df.groupBy(group_col).agg(F.min(value), F.max(value)).collect()
    bin_number = F.lit(None).cast("bigint")
    bin_rows = []
    for label, low, high in bounds:
        edges = _equal_width_edges(low, high, num_bins)
        bin_number = F.when(
            F.col(group_col) == label, _bin_number(value, edges)
        ).otherwise(bin_number)
        bin_rows += [
            (label, i, float(start), float(end))
            for i, (start, end) in enumerate(pairwise(edges), 1)
        ]

    counts = valid_df.groupBy(group_col, bin_number.alias("bin_number")).agg(
        F.count("*").alias("row_count")
    )
    schema = columns(
        **{group_col: TEXT}, bin_number=BIGINT, bin_start=DOUBLE, bin_end=DOUBLE
    )
    bins = create_literal_frame(df.sparkSession, bin_rows, schema)
    return bins.join(counts, [group_col, "bin_number"], "left").fillna(0, ["row_count"])
