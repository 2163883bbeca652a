"""Test that iterative joins avoid shuffling the large side."""

import pytest
from pyspark.sql import functions as F

from creaseline.models import queries
from creaseline.operators import pinned
from creaseline.sources.workspace import LoopTable
from tests.records import sorted_rows


def shuffled_columns(plan) -> list[set[str]]:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return shuffled_columns(plan.initialPlan())
    exchange_columns = (
        [set(plan.schema().fieldNames())] if plan.nodeName() == "Exchange" else []
    )
    children = [plan.children().apply(index) for index in range(plan.children().size())]
    return exchange_columns + [
        columns for child in children for columns in shuffled_columns(child)
    ]


def test_player_rate_iterations_do_not_shuffle_matchups(
    spark, sound_dir, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    original_write, shuffles = LoopTable.write, []

    def write_spy(table, df):
        shuffles.extend(shuffled_columns(df._jdf.queryExecution().executedPlan()))
        return original_write(table, df)

    monkeypatch.setattr(LoopTable, "write", write_spy)
    queries.opponent_adjusted_player_rates(spark, sound_dir)
    assert shuffles
    assert not [
        columns
        for columns in shuffles
        if "balls" in columns and columns & {"_key", "_block"}
    ]
    assert not [columns for columns in shuffles if {"batter", "bowler"} <= columns]


@pytest.mark.parametrize("group", ["NULL", "id % 3", "id"])
def test_pinned_join_matches_regular_join_and_splits_skewed_key(
    spark, monkeypatch, group
):
    monkeypatch.setattr(pinned, "ROWS_PER_BLOCK", 20)
    df = spark.range(600).selectExpr(
        "id", "if(id % 2 = 0, -1, id % 37) AS key", f"bigint({group}) AS team"
    )
    values_df = df.select(
        "key", F.nullif(F.col("key") * 10, F.lit(50)).alias("value")
    ).distinct()
    with pinned.pinned(df, "key", "team", spread_by="id") as pinned_table:
        assert sorted_rows(pinned_table.attach(values_df)) == sorted_rows(
            df.join(values_df, "key").select("id", "key", "value")
        )
        assert (
            pinned_table.rows.withColumn("task", F.spark_partition_id())
            .toPandas()
            .query("key == -1")
            .task.nunique()
            > 3
        )
    assert not pinned_table.rows.storageLevel.useDisk
