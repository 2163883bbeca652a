"""Builders and assertion helpers for small test tables. All teams, players and places in the tests are fictional."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from creaseline.schemas import INPUT_TABLES

NOON = datetime(2014, 4, 1, 12, tzinfo=UTC)


def make_match(match_id: int = 1, **overrides) -> dict:
    """Build a valid match record. By default, the Owls win by ten runs."""
    return {
        "id": match_id,
        "season": "2014",
        "city": "Northby",
        "date": "2014-04-01",
        "match_type": "League",
        "player_of_match": "A Ash",
        "venue": "North Oval",
        "team1": "Owls",
        "team2": "Foxes",
        "toss_winner": "Owls",
        "toss_decision": "bat",
        "winner": "Owls",
        "result": "runs",
        "result_margin": 10.0,
        "target_runs": None,
        "target_overs": 20.0,
        "super_over": "N",
        "method": None,
        "umpire1": "U One",
        "umpire2": "U Two",
    } | overrides


def make_ball(
    match_id: int = 1, number: int = 1, runs: int = 0, extras: int = 0, **overrides
) -> dict:
    """Build a valid delivery record. By default, the Foxes bowl to the Owls in the first over."""
    return {
        "match_id": match_id,
        "inning": 1,
        "batting_team": "Owls",
        "bowling_team": "Foxes",
        "over": 0,
        "ball": number,
        "batter": "A Ash",
        "bowler": "F Fir",
        "non_striker": "B Birch",
        "batsman_runs": runs,
        "extra_runs": extras,
        "total_runs": runs + extras,
        "extras_type": None,
        "is_wicket": 0,
        "player_dismissed": None,
        "dismissal_kind": None,
        "fielder": None,
    } | overrides


def make_wicket(
    dismissal_kind: str | None, player: str | None = "A Ash", fielder: str | None = None
) -> dict:
    """Return the field overrides that mark a delivery as a wicket."""
    return {
        "is_wicket": 1,
        "player_dismissed": player,
        "dismissal_kind": dismissal_kind,
        "fielder": fielder,
    }


def make_event(
    event_id: int, delivery: dict, minute: float = 0, delay: float = 1, **overrides
) -> dict:
    """Build a feed event for a delivery bowled `minute` minutes after noon and sent `delay` seconds later."""
    bowled_at = NOON + timedelta(minutes=minute)
    timestamps = {
        "bowled_at": bowled_at,
        "sent_at": bowled_at + timedelta(seconds=delay),
    }
    return {
        "event_id": event_id,
        **timestamps,
        "revision": 1,
        "is_void": False,
        **delivery,
    } | overrides


def make_update(update_id: int, row: dict, minute: float = 0) -> dict:
    """Build a match update issued `minute` minutes after noon."""
    return {
        "update_id": update_id,
        "issued_at": NOON + timedelta(minutes=minute),
        **row,
    }


def make_source_file(
    file_id: int, dataset: str, csv_text: str, checksum: str | None = None
) -> dict:
    """Build a source file record for a raw CSV file."""
    metadata = {
        "file_id": file_id,
        "dataset": dataset,
        "file_name": f"{dataset}_{file_id}.csv",
    }
    return metadata | {"recorded_sha256": checksum, "csv_text": csv_text}


def make_aliases(aliases: dict[str, str]) -> list[dict]:
    """Build alias table rows from a mapping of raw names to standard names."""
    return [
        {"raw_name": raw, "standard_name": standard}
        for raw, standard in aliases.items()
    ]


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def make_input_frame(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def write_input_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def add_feed_file(folder: Path, events: Iterable[dict]) -> None:
    """Append a Parquet file of events to the delivery feed."""
    feed_dir = folder / "delivery_feed.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table("delivery_feed", events),
        feed_dir / f"{len(list(feed_dir.iterdir())):04d}.parquet",
    )


def _normalize_nan(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows in a deterministic order, sorting on non-float values first to tolerate floating-point error."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(
        *[map(_normalize_nan, column.to_pylist()) for column in arrow_table.columns],
        strict=True,
    )
    return sorted(
        rows,
        key=lambda row: (
            repr([cell for cell in row if not isinstance(cell, float)]),
            repr(row),
        ),
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, value types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        sorted_rows(actual), sorted_rows(expected), strict=True
    ):
        assert list(map(type, actual_row)) == list(map(type, expected_row)), (
            actual_row,
            expected_row,
        )
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(cell, rel=1e-9) if isinstance(cell, float) else cell
                for cell in expected_row
            )
            assert actual_row == approx_row, (actual_row, expected_row)


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key
