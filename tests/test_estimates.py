"""Tests that compare sketch-based estimates with exact results from DuckDB."""

import duckdb
import numpy as np
import pytest

from creaseline.duckdb_sql import statement
from creaseline.exploration import queries
from creaseline.exploration.estimates import SCORE_QUANTILES
from creaseline.schemas import INPUT_TABLES, RAW_DELIVERIES
from tests.records import collect_by_key, write_input_folder


@pytest.fixture(scope="module", params=["generated", "awkward", "empty"])
def folder(request, data_root, awkward_dir, tmp_path_factory) -> str:
    if request.param == "empty":
        return write_input_folder(tmp_path_factory.mktemp("empty"))
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def duck(folder):
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        connection.sql(statement("clean_matches")).create_view("matches")
        yield connection


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_column_cardinalities(spark, folder, duck):
    estimates = collect_by_key(
        queries.approx_column_cardinality(spark, folder), "column_name"
    )
    sql_exprs = {name: f'"{name}"' for name in RAW_DELIVERIES.names} | {
        "ball_key": '(match_id, inning, "over", ball)'
    }
    assert set(estimates) == set(sql_exprs)
    for name, expr in sql_exprs.items():
        counts = duck.sql(
            f"SELECT count({expr}), count(DISTINCT {expr}) FROM raw_deliveries"
        )
        [(non_null_count, distinct_count)] = counts.fetchall()
        assert estimates[name][1:] == (non_null_count, approx_count(distinct_count))


def test_players_by_season(spark, folder, duck):
    exact_rows = duck.sql("""
        SELECT season_standard, list(DISTINCT name)
        FROM (
            SELECT season_standard, unnest([batter, bowler, non_striker, player_dismissed, fielder, player_of_match])
            FROM matches LEFT JOIN raw_deliveries USING (match_id)
        ) named(season_standard, name)
        GROUP BY 1 ORDER BY 1
        """).fetchall()
    estimates = collect_by_key(
        queries.approx_players_by_season(spark, folder), "season"
    )
    cumulative_players = set()
    assert len(estimates) == len(exact_rows)
    for season, names in exact_rows:
        players = set(names) - {None}
        cumulative_players |= players
        assert estimates[season][1:] == (
            approx_count(len(players)),
            approx_count(len(cumulative_players)),
        )


def test_batting_score_quantiles(spark, folder, duck):
    exact_rows = duck.sql("""
        SELECT selection, list(score)
        FROM (
            SELECT unnest(list_distinct(['All', season_standard])) AS selection, sum(batsman_runs)::BIGINT AS score
            FROM matches JOIN raw_deliveries USING (match_id) WHERE batter IS NOT NULL
            GROUP BY season_standard, match_id, inning, batter
        )
        GROUP BY 1
        """).fetchall()
    estimates = collect_by_key(
        queries.approx_batting_score_quantiles(spark, folder), "selection"
    )
    assert len(estimates) == len(exact_rows)
    for selection, score_list in exact_rows:
        scores = np.array(score_list)
        row = estimates[selection]
        assert row.score_count == len(scores) and list(row[2:]) == sorted(row[2:])
        for name, quantile in SCORE_QUANTILES.items():
            assert row[name] in scores
            assert (scores < row[name]).sum() <= (quantile + 0.005) * len(scores) + 1
            assert (scores <= row[name]).sum() >= (quantile - 0.005) * len(scores) - 1
