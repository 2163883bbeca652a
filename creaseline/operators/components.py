"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path of n edges takes
about log n iterations. Each step is a per-node minimum and a join, so high-degree nodes are not a bottleneck.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from creaseline.operators.joins import attach
from creaseline.sources.workspace import LoopTable


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's smallest neighbour."""
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return attach(edges, grandparents, ["parent"], "left").select(
        "node",
        F.coalesce("grandparent", "parent").alias("parent"),
        F.col("grandparent").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and connect its other parents to that one."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    is_other_parent = F.col("parent") != F.col("smallest")
    return attach(edges, min_parents, ["node"]).select(
        F.when(is_other_parent, F.col("parent")).otherwise(F.col("node")).alias("node"),
        F.col("smallest").alias("parent"),
        (F.col("moved") | is_other_parent).alias("moved"),
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for a two-column DataFrame of undirected edges.

    Each component is identified by its smallest node. That node and any isolated nodes are omitted from the result.
    """
    node_cols = input_edges.columns
    table = LoopTable("links")
    edges = input_edges.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("parent")
    )
    edges = table.write(edges.filter(F.col("node") != F.col("parent")).distinct())
    while True:
        observation = Observation()
        updated_edges = (
            _small_star(_large_star(edges))
            .groupBy("node", "parent")
            .agg(F.max("moved").alias("moved"))
        )
        edges = table.write(
            updated_edges.observe(observation, F.count_if("moved").alias("moved")).drop(
                "moved"
            )
        )
        if observation.get["moved"] == 0:
            return edges.withColumnRenamed("parent", "component")
