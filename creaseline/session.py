"""Spark session setup shared by the CLI and the tests."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Skip the pre-write sort when a task writes to only a few partition directories.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Most aggregations use string keys, for which Spark's first-level hash map is slower than the regular one.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # The jobs run hundreds of short, often similar stages. These settings let them reuse generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, local_memory: str = "8g"
) -> SparkSession:
    """Get or create a session, in local mode if `local_cores` is set, otherwise on the `spark-submit` master."""
    config = dict(SPARK_CONFIG)
    if local_cores:
        config |= {
            "spark.master": f"local[{local_cores}]",
            "spark.driver.memory": local_memory,
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": str(local_cores),
            # Deliveries compress to a few bytes per row, so even a small file is worth splitting across cores.
            "spark.sql.files.openCostInBytes": str(256 * 1024),
            "spark.ui.showConsoleProgress": "false",
        }
    return SparkSession.builder.appName("creaseline").config(map=config).getOrCreate()
