"""Test operators against brute-force implementations, using multiple partitions to simulate a cluster."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from creaseline.operators.components import connected_components
from creaseline.operators.distributions import describe, histogram
from creaseline.operators.fixed_point import NotConverged, solve_fixed_point
from creaseline.operators.joins import CardinalityError, KeySet, checked_join
from creaseline.operators.leaderboards import LeaderboardSpec, build_leaderboards
from creaseline.operators.lookup import Lookup
from creaseline.operators.ranking import (
    top_n_with_ties,
    top_n_per_group,
    descending_score,
    ascending_score,
    add_row_numbers,
    rank_rows,
    add_rank_columns,
)
from creaseline.operators.reshape import create_literal_frame
from creaseline.schemas import ALIASES, BIGINT, DOUBLE, TEXT, columns
from tests.records import collect_by_key, sorted_rows

PAIR_SCHEMA = columns(a=BIGINT, b=BIGINT)


@pytest.fixture(autouse=True)
def spread_out(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture
def scores(spark):
    """Return skewed data: most rows share a group and half share a score. Groups and scores may be null."""
    rng = random.Random(2)
    edge_values = [None, -0.0, 0.0, -3.5, 1e300, float("-inf")]
    rows = [
        (
            row_id,
            rng.choices(["hot", "cold", None], [8, 1, 1])[0],
            rng.choices(
                [
                    7.0,
                    rng.uniform(-50, 50),
                    1000 + rng.random(),
                    rng.choice(edge_values),
                ],
                [5, 3, 1, 1],
            )[0],
            rng.choice([None, 1, 2]),
        )
        for row_id in range(3000)
    ]
    return create_literal_frame(
        spark, rows, columns(id=BIGINT, group=TEXT, score=DOUBLE, second=BIGINT)
    ).repartition(5)


@pytest.mark.parametrize("group", [["group"], []])
def test_add_row_numbers_matches_row_number_window(scores, group):
    order = [F.desc("score"), "id"]
    expected = scores.withColumn(
        "place", F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    assert sorted_rows(add_row_numbers(scores, group, order)) == sorted_rows(expected)


def test_add_row_numbers_distributes_tied_scores_across_partitions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    tied_df = spark.range(8000).withColumn("score", F.col("id") * 0)
    partition_sizes = (
        add_row_numbers(tied_df, [], ["score", "id"])
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(size["count"] for size in partition_sizes) < 2000


def test_rank_rows_matches_rank_window(scores):
    window = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("second"))
    expected = scores.withColumn("rank", F.rank().over(window))
    assert sorted_rows(
        rank_rows(scores, ["group"], ["score", "second"], "rank")
    ) == sorted_rows(expected)


def test_add_rank_columns_treats_null_as_smallest_value(scores):
    ranked_df = add_rank_columns(
        scores, {"down": descending_score("score"), "up": ascending_score("second")}
    )
    expected_ranks = [
        F.rank().over(Window.orderBy(order))
        for order in (F.desc("score"), F.asc("second"))
    ]
    assert sorted_rows(ranked_df.select("id", "down", "up")) == sorted_rows(
        scores.select("id", *expected_ranks)
    )


def test_top_n_per_group_returns_same_rows_above_window_group_limit_threshold(
    spark, configure
):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    expected = sorted_rows(top_n_per_group(df, ["group"], [F.desc("id")], 7))
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": 6})
    assert sorted_rows(top_n_per_group(df, ["group"], [F.desc("id")], 7)) == expected


def test_top_n_with_ties_keeps_ties_at_cutoff(spark):
    df = create_literal_frame(spark, enumerate([9, 8, 7, 7, 6]), PAIR_SCHEMA)
    assert sorted_rows(top_n_with_ties(df, [], [F.desc("b")], 3, "rank")) == [
        (0, 9, 1),
        (1, 8, 2),
        (2, 7, 3),
        (3, 7, 3),
    ]


@pytest.mark.parametrize("length", [None, 10])
def test_each_leaderboard_applies_its_own_order_filter_and_limit(spark, length):
    df = create_literal_frame(spark, [(1, 5), (2, 5), (3, None), (4, 1)], PAIR_SCHEMA)
    specs = {
        "most": LeaderboardSpec([descending_score("b")], length=2),
        "least": LeaderboardSpec([ascending_score("b")], F.col("a") > 1, length),
    }
    assert sorted_rows(build_leaderboards(df, "a", specs).drop("b")) == [
        ("least", 1, 3),
        ("least", 2, 4),
        ("least", 3, 2),
        ("most", 1, 1),
        ("most", 2, 2),
    ]


def test_describe_matches_numpy(spark):
    rng = np.random.default_rng(3)
    samples = {
        "spread": rng.normal(0, 50, 1001),
        "far_from_zero": 1e9 + rng.random(500),
        "few_values": rng.integers(0, 3, 802),
        "pair": np.array([1.0, 4.0]),
        None: np.array([2.0, 2.0, 3.0]),
    }
    rows = [
        (name, float(value)) for name, values in samples.items() for value in values
    ]
    rows += [("pair", None), ("pair", float("nan")), ("single", 5.0), ("nothing", None)]
    stats = collect_by_key(
        describe(
            create_literal_frame(spark, rows, columns(name=TEXT, x=DOUBLE)),
            ["name"],
            "x",
        ),
        "name",
    )
    for name, values in samples.items():
        quartiles = np.percentile(values, [0, 25, 50, 75, 100])
        assert stats[name][1:] == pytest.approx(
            (len(values), values.mean(), values.std(ddof=1), *quartiles)
        )
    assert stats["single"][1:] == (1, 5, None, 5, 5, 5, 5, 5)
    assert "nothing" not in stats


def test_histogram_bins_include_left_edge(spark):
    rows = [("edges", float(value)) for value in range(0, 61, 3)] + [
        ("constant", 4.0),
        ("other", 1.0),
    ]
    rows += [("edges", value) for value in (None, float("nan"), float("inf"))]
    df = create_literal_frame(spark, rows, columns(name=TEXT, x=DOUBLE))
    bins = collect_by_key(
        histogram(df, "name", ["edges", "constant", "absent"], "x", 20),
        "name",
        "bin_number",
    )
    assert len(bins) == 40
    assert [bins["edges", number].row_count for number in range(1, 21)] == [1] * 19 + [
        2
    ]
    assert [
        number for number in range(1, 21) if bins["constant", number].row_count
    ] == [11]
    assert (bins["constant", 1].bin_start, bins["constant", 20].bin_end) == (3.5, 4.5)


def _flood_fill_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return {node: component for node, component in labels.items() if node != component}


def test_connected_components_on_long_chains_star_and_cycle(spark):
    shuffled_nodes = random.Random(4).sample(range(1000, 1300), 300)
    edges = [(node, node + 1) for node in range(200)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(5000, node) for node in range(4000, 4400)] + [
        (7001, 7002),
        (7002, 7003),
        (7003, 7001),
        (8000, 8000),
    ]
    components = connected_components(
        create_literal_frame(spark, edges, PAIR_SCHEMA)
    ).collect()
    assert sorted(components) == sorted(_flood_fill_components(edges).items())


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(links=st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=40))
def test_connected_components_on_random_graphs(spark, links):
    components = connected_components(
        create_literal_frame(spark, links, PAIR_SCHEMA)
    ).collect()
    assert sorted(components) == sorted(_flood_fill_components(links).items())


def test_checked_join_raises_on_cardinality_violation(spark):
    duplicates_df = create_literal_frame(spark, [(1, 1), (1, 2), (2, 3)], PAIR_SCHEMA)
    unique_df = create_literal_frame(spark, [(1, 9)], columns(a=BIGINT, c=BIGINT))
    assert sorted_rows(checked_join(duplicates_df, unique_df, ["a"])) == [
        (1, 1, 9),
        (1, 2, 9),
        (2, 3, None),
    ]
    with pytest.raises(CardinalityError, match="a=1 occurs 2 times in the right"):
        checked_join(unique_df, duplicates_df, ["a"])
    with pytest.raises(CardinalityError, match="left"):
        checked_join(duplicates_df, unique_df, ["a"], one_to_one=True)


@pytest.mark.parametrize(
    ("limit", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_key_set_is_broadcast_only_up_to_its_limit(spark, capsys, limit, join):
    keys = KeySet(spark.range(3), broadcast_limit=limit)
    assert sorted_rows(keys.keep(spark.range(1, 5))) == [(1,), (2,)]
    assert sorted_rows(keys.remove(spark.range(1, 5))) == [(3,), (4,)]
    keys.keep(spark.range(1, 5)).explain()
    assert join in capsys.readouterr().out


@pytest.mark.parametrize("inline_limit", [0, 3, 4])
def test_lookup_falls_back_to_equivalent_join_above_inline_limit(
    spark, capsys, inline_limit
):
    edge_case_text = 'it\'s "${x}" \\ \N{CRICKET BAT AND BALL}' * 5_000
    aliases_df = create_literal_frame(
        spark,
        [
            ("a", "b"),
            ("a", "b"),
            ("b", edge_case_text),
            (edge_case_text, ""),
            (None, "c"),
        ],
        ALIASES,
    )
    names_df = create_literal_frame(
        spark,
        [(name,) for name in ("a", "b", edge_case_text, "A", None)],
        columns(name=TEXT),
    )
    result_df = Lookup(aliases_df, inline_limit).add(names_df, {"listed": "name"})
    assert dict(result_df.collect()) == {
        "a": "b",
        "b": edge_case_text,
        edge_case_text: "",
        "A": None,
        None: None,
    }
    assert result_df.count() == 5
    result_df.explain()
    assert ("Join" in capsys.readouterr().out) == (inline_limit < 4)


@pytest.mark.parametrize("inline_limit", [0, 2])
def test_lookup_rejects_conflicting_mappings(spark, inline_limit):
    aliases_df = create_literal_frame(spark, [("a", "b"), ("a", "c")], ALIASES)
    with pytest.raises(CardinalityError, match="'a'"):
        Lookup(aliases_df, inline_limit).add(aliases_df, {"listed": "raw_name"})


def test_fixed_point_solver_raises_when_not_converged(spark):
    initial_df = spark.range(3).withColumns({"value": F.lit(0.0), "weight": F.lit(1.0)})
    constant_error_columns = {"step": F.lit(1.0), "error": F.lit(1.0)}
    with pytest.raises(NotConverged):
        solve_fixed_point(
            initial_df,
            lambda df: df.withColumns(constant_error_columns),
            0.1,
            max_iterations=3,
        )
