"""Test that streaming results match batch SQL over the full feed, despite out-of-order events and restarts."""

import random
import shutil
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from creaseline.duckdb_sql import statement
from creaseline.plans.layers import Archive
from creaseline.queries import QUERIES_BY_AREA
from creaseline.schemas import INPUT_TABLES
from creaseline.sources import ledger
from creaseline.sources.inputs import InputFolder
from creaseline.sources.store import DraftRelease
from creaseline.streaming import sink
from creaseline.streaming.cleaning import CleanFeed
from creaseline.streaming.monitoring import FeedHealth, PlaySessions
from creaseline.streaming.scores import Scoreboard, SeasonLeaders
from tests.leagues import generate_dirty_league
from tests.records import (
    add_feed_file,
    make_ball,
    make_event,
    make_input_frame,
    make_match,
    sorted_rows,
    make_wicket,
    write_input_folder,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends events, runs a table's stream over all available input, and returns the result."""

    def process_events(table, *events):
        if events:
            add_feed_file(tmp_path, events)
        return table.follow(InputFolder(spark, str(tmp_path)).stream("delivery_feed"))

    return process_events


@pytest.mark.parametrize("name", QUERIES_BY_AREA["streaming"])
def test_results_are_independent_of_arrival_order_batching_and_restarts(
    spark, awkward_dir, tmp_path, name
):
    events = generate_dirty_league()["delivery_feed"]
    input_dir = tmp_path / "input"
    random.Random(5).shuffle(events)
    shutil.copytree(
        awkward_dir, input_dir, ignore=shutil.ignore_patterns("delivery_feed.*")
    )
    for batch in range(3):
        add_feed_file(input_dir, events[batch::3])
        result_df = QUERIES_BY_AREA["streaming"][name](
            spark, str(input_dir), str(tmp_path / "output")
        )

    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(
                str(Path(awkward_dir, f"{table}.parquet"))
            ).create_view(table)
        assert sorted_rows(result_df) == sorted_rows(
            connection.sql(statement(name)).to_arrow_table()
        )


def test_scoreboard_retracts_corrected_and_voided_deliveries(outputs, arrive):
    scoreboard = Scoreboard(outputs.live("scoreboard"))

    def ingest_and_get_runs(*events):
        return dict(
            arrive(scoreboard, *events).select("match_id", "total_runs").collect()
        )

    assert ingest_and_get_runs(
        make_event(1, make_ball(1, runs=6)), make_event(2, make_ball(2, runs=1))
    ) == {1: 6, 2: 1}
    (first_batch_path,) = scoreboard.store.current().locations("ledger")
    assert ingest_and_get_runs(make_event(3, make_ball(1, runs=4), revision=2)) == {
        1: 4,
        2: 1,
    }
    assert ingest_and_get_runs(
        make_event(5, make_ball(1), revision=4, is_void=True)
    ) == {2: 1}
    assert ingest_and_get_runs(make_event(4, make_ball(1, runs=3), revision=3)) == {
        2: 1
    }
    assert ingest_and_get_runs(make_event(6, make_ball(1, runs=2), revision=5)) == {
        1: 2,
        2: 1,
    }
    assert first_batch_path in scoreboard.store.current().locations("ledger")


def test_batch_leaves_other_matches_unchanged(outputs, arrive):
    scoreboard = Scoreboard(outputs.live("scoreboard"))
    arrive(
        scoreboard,
        make_event(1, make_ball(1, runs=6)),
        make_event(2, make_ball(2, runs=1)),
    )
    updated_df = arrive(scoreboard, make_event(3, make_ball(1, number=2, runs=4)))
    assert sorted_rows(updated_df.select("match_id", "total_runs")) == [(1, 10), (2, 1)]


def test_long_running_stream_compacts_ledger_and_deletes_only_its_own_stale_folders(
    spark, outputs, arrive, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "FOLDERS_PER_TIER", 2)
    monkeypatch.setattr(sink, "RELEASES_KEPT", 1)
    arrive(Scoreboard(outputs.live("scoreboard")), make_event(1, make_ball(runs=1)))
    scoreboard = Scoreboard(outputs.live("scoreboard"))
    data_dir = Path(scoreboard.store.root, "data")
    previous_run_dirs = set(data_dir.iterdir())

    for number in (2, 3, 4):
        add_feed_file(tmp_path, [make_event(number, make_ball(number=number, runs=1))])
    scoreboard.start(
        InputFolder(spark, str(tmp_path)).stream("delivery_feed", maxFilesPerTrigger=1)
    ).awaitTermination()
    assert scoreboard.read().first().total_runs == 4
    assert len(scoreboard.store.current().locations("ledger")) == 1
    assert previous_run_dirs < set(data_dir.iterdir())
    remaining_tables = sorted(
        folder.name.split("-")[0]
        for folder in set(data_dir.iterdir()) - previous_run_dirs
    )
    assert remaining_tables == ["by_match", "changes", "ledger"]


def test_season_leaders_retract_voided_deliveries_and_include_late_arriving_match(
    spark, outputs, arrive, tmp_path
):
    matches_dir = write_input_folder(tmp_path / "listing", raw_matches=[make_match(1)])
    leaders = SeasonLeaders(outputs.live("leaders"), InputFolder(spark, matches_dir))

    def ingest_and_get_scorers(*events):
        return sorted_rows(
            arrive(leaders, *events)
            .filter("board = 'runs'")
            .select("player", "amount", "matches")
        )

    initial_balls = [
        make_ball(1, runs=4),
        make_ball(1, number=2, runs=6, batter="B Birch"),
        make_ball(2, runs=1),
    ]
    assert ingest_and_get_scorers(
        *[make_event(*indexed_ball) for indexed_ball in enumerate(initial_balls)]
    ) == [("A Ash", 4, 1), ("B Birch", 6, 1)]
    assert ingest_and_get_scorers(
        make_event(3, make_ball(1, number=2), revision=2, is_void=True)
    ) == [("A Ash", 4, 1)]
    write_input_folder(tmp_path / "listing", raw_matches=[make_match(1), make_match(2)])
    assert ingest_and_get_scorers() == [("A Ash", 5, 2)]
    assert ingest_and_get_scorers(make_event(4, make_ball(1, number=3, runs=2))) == [
        ("A Ash", 7, 2)
    ]


def test_unranked_player_enters_leaderboard_when_leader_runs_are_revised_down(
    spark, outputs, arrive, tmp_path
):
    inputs = InputFolder(
        spark,
        write_input_folder(
            tmp_path / "listing", raw_matches=[make_match(1), make_match(2)]
        ),
    )
    leaders = SeasonLeaders(outputs.live("leaders"), inputs, places=1)
    arrive(
        leaders,
        make_event(1, make_ball(1, runs=6)),
        make_event(2, make_ball(2, runs=4, batter="B Birch")),
    )
    assert (
        arrive(leaders, make_event(3, make_ball(1, runs=1), revision=2))
        .filter("board = 'runs'")
        .first()
        .player
        == "B Birch"
    )


def test_late_event_merges_sessions_when_gaps_are_exactly_fifteen_minutes(
    outputs, arrive
):
    sessions = PlaySessions(outputs.live("sessions"))
    initial_df = arrive(
        sessions,
        make_event(1, make_ball(), minute=0),
        make_event(2, make_ball(), minute=30),
        make_event(3, make_ball(), minute=45.5),
    )
    assert sorted(row[3:] for row in initial_df.fillna(0).collect()) == [
        (1, 0),
        (1, 930),
        (1, 1800),
    ]
    merged_df = arrive(
        sessions,
        make_event(4, make_ball(), minute=15, delay=10**6),
        make_event(1, make_ball(), minute=0),
    )
    assert sorted(row[3:] for row in merged_df.collect()) == [(1, 930), (3, None)]


@pytest.mark.parametrize("publishes_first", [False, True])
def test_rows_are_counted_exactly_once_on_crash_before_or_after_publish(
    outputs, arrive, monkeypatch, publishes_first
):
    health = FeedHealth(outputs.live("health"))
    original_publish = DraftRelease.publish

    def failing_publish(draft, **metadata):
        if publishes_first:
            original_publish(draft, **metadata)
        raise OSError("a failure made up for the test")

    arrive(health, make_event(1, make_ball()))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DraftRelease, "publish", failing_publish)
        arrive(health, make_event(1, make_ball()), make_event(2, make_ball(number=2)))
    hourly_stats = arrive(health).first()
    assert (hourly_stats.received_rows, hourly_stats.events) == (3, 2)


def test_apply_batch_rejects_out_of_sequence_batch_id(spark, outputs):
    health = FeedHealth(outputs.live("health"))
    with pytest.raises(RuntimeError, match="batch 7"):
        health.apply_batch(
            health.entries(
                make_input_frame(spark, "delivery_feed", [make_event(1, make_ball())])
            ),
            7,
        )


def test_invalid_events_are_quarantined_once_with_reasons(
    spark, sound_dir, outputs, tmp_path
):
    events = [
        make_event(1, make_ball()),
        make_event(2, make_ball(runs=-1, total_runs=0)),
        make_event(3, make_ball(**make_wicket(None))),
    ]
    clean_feed = CleanFeed(
        outputs.live("clean"), Archive(spark, sound_dir).rules.team_aliases
    )
    for _ in range(2):
        add_feed_file(tmp_path, events)
    feed_df = InputFolder(spark, str(tmp_path)).stream(
        "delivery_feed", maxFilesPerTrigger=1
    )
    clean_feed.start(feed_df).awaitTermination()
    assert sorted_rows(clean_feed.read().select("event_id")) == [(1,)]
    assert sorted_rows(clean_feed.quarantined().select("event_id", "reasons")) == [
        (2, ["negative_runs", "run_arithmetic"]),
        (3, ["wicket_details_missing"]),
    ]
