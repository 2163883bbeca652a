"""Test helpers for inspecting the physical plans of job outputs."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(plan.plan())
        node_records = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if plan.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def no_sorted_writes() -> Iterator[None]:
    """Fail on any write that uses partitionBy, since it makes Spark sort all rows within each task."""
    with patch.object(
        DataFrameWriter,
        "partitionBy",
        side_effect=AssertionError("This write sorts its rows"),
    ):
        yield
