"""Tests that updates and corrections produce the same tables regardless of batching, replays or interruptions."""

from pathlib import Path

import pytest

from creaseline.jobs import corrections
from creaseline.plans.cleaning import standardize_calendar
from creaseline.plans.summaries import batting_summary
from creaseline.sources.store import DraftRelease
from tests.records import (
    make_ball,
    make_event,
    make_input_frame,
    make_match,
    sorted_rows,
    make_update,
)


@pytest.fixture
def interrupted(monkeypatch):
    """Return a runner that interrupts a job after it writes its files but before it publishes them."""

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    def run(job, *args):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(DraftRelease, "publish", raise_interrupt)
            job(*args)

    return run


UPDATES = [
    make_update(9, make_match(1, city="Early"), minute=0),
    make_update(2, make_match(1), minute=5),
    make_update(3, make_match(2, city="Lower id"), minute=1),
    make_update(4, make_match(2, city=None), minute=1),
    make_update(5, make_match(4, city="New"), minute=0),
    make_update(6, make_match(4, city="Newer"), minute=1),
]


STORED_DELIVERIES = [
    make_ball(1, 1, runs=1),
    make_ball(1, 2, runs=2),
    make_ball(1, 2, runs=2),
    make_ball(1, 3),
    make_ball(2, runs=3),
    make_ball(3),
    make_ball(3),
]
EVENTS = [
    make_event(1, make_ball(1, 1, runs=4), revision=2),
    make_event(2, make_ball(1, 1, runs=6), revision=1),
    make_event(3, make_ball(2), revision=2, is_void=True),
    make_event(4, make_ball(2, runs=1), revision=1),
    make_event(6, make_ball(4, runs=6), revision=2),
    make_event(5, make_ball(4), revision=2, is_void=True),
    make_event(7, make_ball(1, 2, runs=2)),
    make_event(8, make_ball(1, 3)),
]
CORRECTED_DELIVERIES = [
    make_ball(1, 1, runs=4),
    make_ball(1, 2, runs=2),
    make_ball(1, 3),
    make_ball(3),
    make_ball(3),
    make_ball(4, runs=6),
]


def test_refresh_rewrites_only_affected_seasons_and_drops_voided_batters(
    spark, outputs, interrupted
):
    matches = [
        make_match(1, season="1999/00"),
        make_match(2, season="2014"),
        make_match(3, season=""),
    ]
    matches_df = standardize_calendar(make_input_frame(spark, "raw_matches", matches))
    valid_balls = [make_ball(1, runs=1), make_ball(2, runs=2)]
    voided_balls = [make_ball(2, 2, batter="Ghost"), make_ball(3)]
    deliveries_df = make_input_frame(
        spark, "raw_deliveries", valid_balls + voided_balls
    )
    events = [
        make_event(event_id, row, is_void=True)
        for event_id, row in enumerate(voided_balls)
    ]
    events.append(make_event(9, make_ball(2, 3, runs=4)))
    feed_df = make_input_frame(spark, "delivery_feed", events)
    target = outputs.maintained("batting_summary")

    corrections.store_batting_summary(matches_df, deliveries_df, target, "first")
    original_paths = set(target.current().locations("batting_summary"))
    interrupted(
        corrections.refresh_batting_summary, matches_df, deliveries_df, feed_df, target
    )
    assert target.read("batting_summary").count() == 4

    expected_df = batting_summary(
        matches_df,
        make_input_frame(
            spark, "raw_deliveries", [*valid_balls, make_ball(2, 3, runs=4)]
        ),
    )
    for _ in range(2):
        refreshed_df = corrections.refresh_batting_summary(
            matches_df, deliveries_df, feed_df, target
        )
        assert sorted_rows(refreshed_df.drop("refreshed")) == sorted_rows(expected_df)
    assert sorted_rows(refreshed_df.select("season", "refreshed")) == [
        ("1999/00", False),
        ("2014", True),
    ]
    assert len(original_paths & set(target.current().locations("batting_summary"))) == 1
