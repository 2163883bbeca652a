"""Test the write behavior that keeps a release's shuffle and spill volume proportional to its input."""

from pyspark.sql import functions as F
from creaseline.sources.store import Store
from tests.plans import no_sorted_writes
from tests.records import sorted_rows


def test_append_split_routes_rows_to_tables_without_sorting(spark, tmp_path):
    df = spark.range(4).withColumn("note", F.lit("x"))
    target_table = F.when(F.col("id") % 2 == 0, "even").otherwise("odd")
    with no_sorted_writes(), Store(spark, str(tmp_path)).draft() as draft:
        draft.append_split(
            df, target_table, {"even": ["id"], "odd": ["id", "note"], "neither": ["id"]}
        )
        assert sorted_rows(draft.read("even")) == [(0,), (2,)]
        assert sorted_rows(draft.read("odd")) == [(1, "x"), (3, "x")]
        assert draft.columns_in_files("even") == ["id"]
        assert draft.locations("neither") == []
