"""Check physical plans for the properties that queries need to scale on a large cluster."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from creaseline.operators.joins import IdBitmap, attach
from creaseline.queries import QUERIES_BY_AREA, QUERIES
from creaseline.sources.store import WRITERS_PER_PART, repartition_for_write

# Exclude jobs and models: they return materialized tables, so their plans do not show the computation.
PLAN_TESTED_QUERIES = [
    name
    for name, query in QUERIES.items()
    if name not in QUERIES_BY_AREA["models"]
    and "output_dir" not in inspect.signature(query).parameters
]


@pytest.fixture(scope="module")
def plan_of(spark, sound_dir):
    """Yield a function that returns a query's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)

    def explain(name: str) -> str:
        return (
            QUERIES[name](session, sound_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    pool = ThreadPoolExecutor(5)
    plan_futures = {name: pool.submit(explain, name) for name in PLAN_TESTED_QUERIES}
    yield lambda name: plan_futures[name].result()
    pool.shutdown(cancel_futures=True)


def delivery_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "raw_deliveries" in line
    ]


@pytest.mark.parametrize("name", PLAN_TESTED_QUERIES)
def test_plan_has_no_cross_join_python_udf_or_forced_broadcast(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|BroadcastExchange",
        plan_of(name),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    (scan,) = delivery_scans(plan_of("check_chase_targets"))
    assert "EqualTo(inning,1)" in scan
    assert scan.endswith("struct<match_id:bigint,inning:int,total_runs:int>")


def test_delivery_checks_use_single_scan_and_no_join(plan_of):
    plan = plan_of("check_delivery_rules")
    assert len(delivery_scans(plan)) == 1
    assert "Join" not in plan
    assert "from_json" not in plan


def test_skewed_key_is_split_when_joining_aggregate_back(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(60_000, numPartitions=8).select(
        key, F.md5(F.col("id").cast("string")).alias("payload")
    )
    joined_pdf = (
        attach(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert len(joined_pdf) == 60_000
    assert joined_pdf["task"].value_counts().max() < 6_000


def test_large_partition_is_written_by_multiple_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    partition_ids_df = (
        repartition_for_write(spark.range(1_000, numPartitions=16), F.lit(0))
        .select(F.spark_partition_id())
        .distinct()
    )
    assert 1 < partition_ids_df.count() <= WRITERS_PER_PART


def test_partnerships_use_single_scan_and_no_join(plan_of):
    plan = plan_of("batting_partnerships")
    assert len(delivery_scans(plan)) == 1 and "Join" not in plan


@pytest.mark.parametrize("limit", [0, 100])
def test_id_bitmap_is_exact_for_extreme_and_null_ids(spark, limit):
    members = [None, -(2**63), -1, 63, 64, 2**63 - 1]
    non_members = [0, -64, 62, 65]
    ids_df = spark.range(1).select(F.explode(F.lit(members + non_members)).alias("id"))
    bitmap = IdBitmap(ids_df.limit(len(members)), limit)
    assert {row.id for row in bitmap.keep(ids_df).collect()} == set(members)
    assert {row.id for row in bitmap.remove(ids_df).collect()} == set(non_members)
