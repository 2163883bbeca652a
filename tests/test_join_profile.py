"""Tests that left join profile counts are exact even though adjacent keys are packed into one shuffle row."""

import random
from collections import Counter

import pytest

from creaseline.operators.joins import profile_left_join
from creaseline.operators.reshape import create_literal_frame
from creaseline.schemas import BALL_KEY, BIGINT, INT, TEXT, columns
from tests.plans import count_shuffled_rows
from tests.records import sorted_rows


def test_shuffles_one_row_per_over(spark):
    num_overs = 100
    balls_df = spark.range(6 * num_overs, numPartitions=2).selectExpr(
        "id div 120 AS match_id",
        "1 AS inning",
        "id div 6 % 20 AS over",
        "id % 6 + 1 AS ball",
    )
    profile_df = profile_left_join(balls_df.filter("match_id = 0"), balls_df, BALL_KEY)
    assert num_overs <= count_shuffled_rows(profile_df) < 2 * num_overs
    assert sorted_rows(profile_df) == [(120, 0, 0, 120)]


@pytest.mark.parametrize(
    ("left_rows", "right_rows"), [(150, 100), (0, 100), (150, 0), (0, 0)]
)
@pytest.mark.parametrize(
    ("last_type", "last_values"),
    [
        (INT, [None, -(2**31), 6 - 2**31, 2**31 - 1, 2**31 - 7, *range(-10, 18)]),
        (BIGINT, [None, -(2**63), 2**63 - 1, 2**63 - 2, 2**63 - 7, *range(-10, 18)]),
        (TEXT, [None, "", "1", "01", "a"]),
    ],
)
def test_counts_each_join_key_with_null_safe_equality(
    spark, last_type, last_values, left_rows, right_rows
):
    rng = random.Random(1)
    schema = columns(first=BIGINT, last=last_type)
    keys = [(first, last) for first in (None, 1, 2) for last in last_values]
    join_inputs = rng.choices(keys, k=left_rows), rng.choices(keys, k=right_rows)
    left_counts, right_counts = map(Counter, join_inputs)
    profile_df = profile_left_join(
        *[create_literal_frame(spark, rows, schema) for rows in join_inputs],
        schema.names
    )
    assert profile_df.first().asDict() == {
        "left_rows": left_rows,
        "unmatched_rows": sum(
            count for key, count in left_counts.items() if key not in right_counts
        ),
        "repeated_right_keys": sum(count > 1 for count in right_counts.values()),
        "joined_rows": sum(
            count * max(right_counts[key], 1) for key, count in left_counts.items()
        ),
    }
