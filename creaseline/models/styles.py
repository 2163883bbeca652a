"""Batters grouped by how they play."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.cricket import is_ball_faced
from creaseline.sources.workspace import materialize, work_table

# Each share, with the runs off the bat that it counts.
RUNS_BY_SHARE_COLUMN = {"scoreless_share": 0, "four_share": 4, "six_share": 6}

BATTERS_PER_PARTITION = 1_000_000
SEEDS = range(1, 11)


def _standardize_features(batters: DataFrame) -> tuple[Column, int]:
    """The three shares as a vector with mean 0 and spread 1 in each, and the number of batters."""
    moments = [
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in RUNS_BY_SHARE_COLUMN
    ]
    count, *statistics = batters.agg(F.count("*"), *moments).first()
    scaled = [
        (F.col(name) - mean) / spread if varies else F.lit(0.0)
        for name, (mean, spread, varies) in zip(
            RUNS_BY_SHARE_COLUMN, statistics, strict=True
        )
    ]
    return array_to_vector(F.array(*scaled)), count


def _fit_kmeans(points: DataFrame, groups: int) -> KMeansModel:
    """The first fit in which no group is empty. That is nearly always the first one tried."""
    for seed in SEEDS:
        model = KMeans(
            k=groups,
            weightCol="batters",
            seed=seed,
            initSteps=3,
            maxIter=300,
            tol=0.005,
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == groups:
            return model
    raise RuntimeError(f"No start led to {groups} groups that all have batters")


def batter_style_clusters(
    deliveries: DataFrame, groups: int = 4, min_balls_faced: int = 100
) -> DataFrame:
    """K-means groups of batters by how often they fail to score, hit a four and hit a six."""
    faced = (
        deliveries.filter(F.isnotnull("batter") & is_ball_faced())
        .groupBy("batter")
        .agg(
            F.count("*").alias("balls_faced"),
            *[
                (F.count_if(F.col("batsman_runs") == runs) / F.count("*")).alias(name)
                for name, runs in RUNS_BY_SHARE_COLUMN.items()
            ],
        )
    )
    batters = work_table(
        faced.filter(F.col("balls_faced") >= min_balls_faced), "batting-styles"
    )
    features, count = _standardize_features(batters)

    # The starting centres are drawn by position, so a fixed layout gives the same groups on any cluster.
    distinct = batters.groupBy(*RUNS_BY_SHARE_COLUMN).agg(F.count("*").alias("batters"))
    laid_out = distinct.repartition(
        count // BATTERS_PER_PARTITION + 2, *RUNS_BY_SHARE_COLUMN
    ).sortWithinPartitions(*RUNS_BY_SHARE_COLUMN)
    points = materialize(laid_out.select("batters", features.alias("features")))
    possible = min(groups, points.count())
    if possible < 2:
        return batters.withColumn("style_group", F.lit(1))
    assigned = _fit_kmeans(points, possible).transform(
        batters.withColumn("features", features)
    )
    return assigned.select(
        *batters.columns, (F.col("prediction") + 1).alias("style_group")
    )
