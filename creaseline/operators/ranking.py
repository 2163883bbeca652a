"""Distributed ranking and row numbering that avoid sorting a whole group in one task.

A plain window function sends each group to a single task, and a group here can be an entire season or all teams.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions.rates import rounded_ratio
from creaseline.operators.joins import attach
from creaseline.operators.reshape import explode_rows
from creaseline.sources.workspace import materialize

BANDS_PER_LOG_UNIT = 256


def descending_score(col_name: str) -> Column:
    """Return a score that ranks a column in descending order, nulls last."""
    return F.col(col_name).cast("double")


def ascending_score(col_name: str) -> Column:
    """Return a score that ranks a column in ascending order, nulls first."""
    return F.coalesce(-descending_score(col_name), F.lit(float("inf")))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1.

    Up to the window group limit threshold, Spark keeps only `n` rows per group in each task before the shuffle.
    Larger limits fall back to range-partitioned row numbering.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return add_row_numbers(df, group_cols, order_by, output_col).filter(
            F.col(output_col) <= n
        )
    numbered = df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return numbered.filter(F.col(output_col) <= n).withColumn(
        output_col, F.col(output_col).cast("bigint")
    )


def top_n_with_ties(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Like `top_n_per_group`, but tied rows share a rank and are all kept."""
    ranked = df.withColumn(
        output_col, F.rank().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(F.col(output_col) <= n).withColumn(
        output_col, F.col(output_col).cast("bigint")
    )


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "place",
) -> DataFrame:
    """Number all rows of each group from 1. `order_by` must not produce ties.

    Rows are range-partitioned and sorted. A row's number is its position within its group in that partition plus the
    group's row count in earlier partitions, so the window only processes one count per partition and group.
    """
    sort_keys = [*group_cols, *order_by]
    # Range boundaries are sampled, so materialize to ensure counting and numbering see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_group": F.struct(F.lit(0), *group_cols),
                "_slice": F.spark_partition_id(),
                "_row": F.monotonically_increasing_id(),
            }
        )
    )
    counts = partitioned.groupBy("_group", "_slice").agg(
        F.count("*").alias("_rows"), F.max("_row").alias("_last_row")
    )
    running_count = F.sum("_rows").over(Window.partitionBy("_group").orderBy("_slice"))
    offsets = counts.select(
        "_group", "_slice", (running_count - F.col("_last_row")).alias("_shift")
    )
    with_offsets = partitioned.join(offsets, ["_group", "_slice"])
    return with_offsets.select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias(output_col)
    )


def add_preceding_weight(
    df: DataFrame,
    group_cols: Sequence[str],
    score_cols: Sequence[str],
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of `weight_col` over higher-scoring rows in the same group. Scores must be unique within a group.

    The first score is bucketed into logarithmic bands about 0.4% wide. One running sum is computed within each band
    and another across the band totals. The number of bands is bounded by the range of a double.
    """
    primary_score = F.col(score_cols[0]).cast("double")
    band = F.floor(
        F.signum(primary_score) * F.log1p(F.abs(primary_score)) * BANDS_PER_LOG_UNIT
    )
    banded = df.withColumn("_band", band)
    band_key = [*group_cols, "_band"]

    band_totals = banded.groupBy(*band_key).agg(F.sum(weight_col).alias("_weight"))
    group_window = Window.partitionBy(*group_cols).orderBy(F.desc("_band"))
    offsets = band_totals.select(
        *band_key,
        (F.sum("_weight").over(group_window) - F.col("_weight")).alias("_start")
    )

    band_window = Window.partitionBy(*band_key).orderBy(
        *[F.desc(score) for score in score_cols]
    )
    running_sums = banded.withColumn(
        "_within", F.sum(weight_col).over(band_window) - F.col(weight_col)
    )
    return attach(running_sums, offsets, band_key).select(
        *df.columns, (F.col("_start") + F.col("_within")).alias(output_col)
    )


def rank_rows(
    df: DataFrame, group_cols: Sequence[str], score_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Rank all rows of each group by numeric columns, descending with nulls last. Ties share a rank and leave gaps.

    Only distinct scores are ranked and then joined back, so heavily tied scores do not skew the ranking step.
    """
    keys = [*group_cols, *score_cols]
    materialized = materialize(df)
    tie_counts = materialized.groupBy(*keys).agg(F.count("*").alias("_tied"))
    ranks = add_preceding_weight(
        tie_counts, group_cols, score_cols, "_tied", "_ahead"
    ).select(*keys, (F.col("_ahead") + 1).alias(output_col))
    return attach(materialized, ranks, keys)


def add_rank_columns(df: DataFrame, scores: Mapping[str, Column]) -> DataFrame:
    """Add one global rank column per score, ranking all scores in a single pass. Input rows must be distinct."""
    melted = df.select(
        "*",
        explode_rows(
            {"_ranking": name, "_score": score} for name, score in scores.items()
        ),
    )
    ranked = rank_rows(melted, ["_ranking"], ["_score"], "_rank")
    return ranked.groupBy(*df.columns).agg(
        *[
            F.max(F.when(F.col("_ranking") == name, F.col("_rank"))).alias(name)
            for name in scores
        ]
    )


def mean_rank(rank_cols: Collection[str]) -> Column:
    """Return the mean of the rank columns, rounded to two decimal places."""
    return rounded_ratio(sum(F.col(name) for name in rank_cols), F.lit(len(rank_cols)))
