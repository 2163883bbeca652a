"""Season filter options (one season or all seasons) for which most dashboard metrics are precomputed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL_SEASONS = "All"


def explode_selections(df: DataFrame, season_col: str = "season") -> DataFrame:
    """Explode each row into one row per matching `selection`: `ALL_SEASONS` and its own season."""
    return df.withColumn(
        "selection",
        F.explode(F.array_distinct(F.array(F.lit(ALL_SEASONS), season_col))),
    )


def totals_by_selection(
    df: DataFrame, entity_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Sum the additive columns of a season summary by selection and entity."""
    return (
        explode_selections(df)
        .groupBy("selection", entity_col)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
    )


def available_selections(match_seasons: DataFrame) -> DataFrame:
    """Return the distinct `selection` values. `ALL_SEASONS` is included even when there are no matches."""
    all_seasons_df = match_seasons.sparkSession.range(1).select(
        F.lit(ALL_SEASONS).alias("selection")
    )
    return all_seasons_df.union(match_seasons.select("season")).distinct()
