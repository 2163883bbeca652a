"""Partnerships must not depend on whether a pair's deliveries, or duplicates, are aggregated before the shuffle."""

import pytest

from creaseline.analysis import play
from creaseline.analysis.play import batting_partnerships
from creaseline.sources.workspace import work_table
from tests.plans import physical_plan, count_shuffled_rows
from tests.records import make_ball, make_input_frame, make_wicket

BOWLED_WICKET = make_wicket("bowled")
OPENERS = ["A Ash", "B Birch"]
NEXT_PAIR = ["B Birch", "C Cedar"]
ALL_THREE = ["A Ash", "B Birch", "C Cedar"]
# Synthetic innings with deliberate data errors, and the expected players, runs, balls and state of each partnership.
EDGE_CASE_INNINGS = {
    "the pair bats on after a wicket": (
        [{"number": 1, "runs": 1, **BOWLED_WICKET}, {"number": 2, "runs": 2}],
        [(OPENERS, 1, 1, False), (OPENERS, 2, 1, True)],
    ),
    "the wicket of another pair falls in between": (
        [
            {"number": 1, "runs": 1},
            {"number": 2, "batter": "C Cedar", **BOWLED_WICKET},
            {"number": 3, "runs": 2},
        ],
        [(ALL_THREE, 1, 2, False), (OPENERS, 2, 1, True)],
    ),
    "the wicket of another pair shares the first ball": (
        [
            {"number": 1, "runs": 1},
            {"number": 1, "batter": "C Cedar", **BOWLED_WICKET},
            {"number": 2, "runs": 2},
        ],
        [(ALL_THREE, 1, 2, False), (OPENERS, 2, 1, True)],
    ),
    "names are missing and the wicket comes twice": (
        [
            {"number": 1, "batter": None, "non_striker": None},
            *[{"number": 2, "batter": None, **BOWLED_WICKET}] * 2,
            {"number": 3, "batter": "", "non_striker": None},
        ],
        [(["B Birch"], 0, 3, False), ([""], 0, 1, True)],
    ),
    "a ball without an over comes before all others": (
        [
            {"number": 1, **BOWLED_WICKET},
            {"number": 2, "batter": "C Cedar"},
            {"over": None, "runs": 4, "batter": "C Cedar"},
        ],
        [(ALL_THREE, 4, 2, False), (NEXT_PAIR, 0, 1, True)],
    ),
    "overs and balls have extreme numbers": (
        [
            {"over": -(2**31), "number": -(2**31), **BOWLED_WICKET},
            {"over": 2**31 - 1, "number": 2**31 - 1, "batter": "C Cedar"},
        ],
        [(OPENERS, 0, 1, False), (NEXT_PAIR, 0, 1, True)],
    ),
    "nothing is known of the only ball": (
        [{"batter": None, "non_striker": None, "total_runs": None, "is_wicket": None}],
        [([], None, 1, None)],
    ),
}


def test_deliveries_are_shuffled_once(spark):
    deliveries_df = make_input_frame(
        spark, "raw_deliveries", [make_ball(1, 1), make_ball(1, 2)]
    )
    assert physical_plan(batting_partnerships(deliveries_df)).count("Exchange") == 1


def test_only_irregular_matches_shuffle_unaggregated_deliveries(
    spark, tmp_path, monkeypatch
):
    shuffled_row_counts = []

    def work_table_spy(df, purpose):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return work_table(df, purpose)

    monkeypatch.setattr(play, "work_table", work_table_spy)
    singles = [
        make_ball(1, n, runs=1, batter=OPENERS[n % 2], non_striker=OPENERS[1 - n % 2])
        for n in range(50)
    ]
    regular_balls = [
        *singles,
        make_ball(1, 50, **BOWLED_WICKET),
        *[make_ball(1, n, over=1, batter="C Cedar") for n in range(50)],
    ]
    irregular_balls = [
        make_ball(2, 1),
        make_ball(2, 2, **BOWLED_WICKET),
        make_ball(2, 3),
    ]
    make_input_frame(spark, "raw_deliveries", regular_balls + irregular_balls).coalesce(
        1
    ).write.parquet(path := str(tmp_path / "balls"))
    assert count_shuffled_rows(
        batting_partnerships(spark.read.parquet(path))
    ) == 2 + len(irregular_balls)
    assert shuffled_row_counts == [3]
