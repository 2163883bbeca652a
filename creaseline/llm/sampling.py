"""Deterministic hash-based sampling, so that a retried task selects the same rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.operators.joins import attach
from creaseline.sources.workspace import materialize

# Candidates drawn per requested row, to allow for sampling variance and error in the approximate count.
OVERSAMPLING_FACTOR = 1.25


def uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52


def balanced_sample(
    df: DataFrame, labels: Sequence[str], max_rows: int, max_bytes: int
) -> DataFrame:
    """Draw a stratified sample of distinct, untruncated texts for training a classifier.

    Returns `text`, the label columns and `weight`, the number of texts each row represents. Each label combination
    gets an equal share of `max_rows` and `max_bytes`. Oversized texts are considered last, and may exceed the byte
    budget only as the sole row of their stratum. Duplicates count once, and selection depends only on texts and labels.
    """
    df = df.select("text", *labels, uniform("text").alias("_draw"))
    strata = materialize(
        df.groupBy(*labels).agg(F.approx_count_distinct("_draw").alias("_texts"))
    )
    num_strata = max(strata.count(), 1)
    if num_strata > max_rows:
        raise ValueError(
            f"A sample of {max_rows} rows cannot hold {num_strata} combinations of {', '.join(labels)}"
        )
    row_quota = max_rows // num_strata

    is_candidate = F.col("_draw") * F.col("_texts") < OVERSAMPLING_FACTOR * row_quota
    candidates = attach(df, F.broadcast(strata), labels).filter(is_candidate).distinct()
    stratum_window = Window.partitionBy(*labels)
    size = F.octet_length("text")
    byte_quota = max_bytes / num_strata
    ordered_window = stratum_window.orderBy(size > byte_quota / 4, "_draw")
    running_count = F.count("*").over(ordered_window)
    fits_quota = (running_count == 1) | (running_count <= row_quota) & (
        F.sum(size).over(ordered_window) <= byte_quota
    )
    sampled = candidates.withColumn("_fits", fits_quota).filter("_fits")
    weight = F.greatest(F.col("_texts") / F.count("*").over(stratum_window), F.lit(1.0))
    return sampled.select("text", *labels, weight.alias("weight"))
