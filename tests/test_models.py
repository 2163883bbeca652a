"""Test ratings against dense solvers, forecasts on held-out seasons, and clusters and identities on synthetic data."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creaseline.models import forecasts, queries, styles
from creaseline.plans.layers import Archive
from tests.leagues import generate_valid_league
from tests.records import (
    make_ball,
    collect_by_key,
    make_input_frame,
    make_match,
    sorted_rows,
    write_input_folder,
)

HELD_OUT = list(forecasts.HELD_OUT_SEASONS)


def _write_imbalanced_league(folder) -> str:
    """Write two high-volume leagues linked by one match, an unbeaten team, and a chain where the higher team always wins."""
    results = (
        [("A", "B")] * 900
        + [("B", "A")] * 300
        + [("C", "D")] * 700
        + [("D", "C")] * 600
        + [("B", "C")]
    )
    results += [("Unbeaten", "A")] * 2000 + [
        (f"Rung {rank}", f"Rung {rank + 1}") for rank in range(12)
    ] * 60
    matches = [
        make_match(match_id, team1=winner, team2=loser, winner=winner)
        for match_id, (winner, loser) in enumerate(results)
    ]
    balls = [make_ball(runs=6, batter="Hot")] * 9000 + [
        make_ball(runs=0, batter="Blocker", bowler="Miser")
    ] * 4000
    return write_input_folder(
        folder,
        raw_matches=matches,
        raw_deliveries=[*balls, make_ball(runs=1), make_ball(runs=1, bowler="Miser")],
    )


@pytest.fixture(params=["generated", "awkward", "lopsided"])
def folder(request, data_root, awkward_dir, tmp_path) -> str:
    if request.param == "lopsided":
        return _write_imbalanced_league(tmp_path)
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


def test_team_strengths_match_bradley_terry_solution(spark, folder):
    aliases = dict(pd.read_parquet(f"{folder}/team_aliases.parquet").to_numpy())
    decided_pdf = pd.read_parquet(f"{folder}/raw_matches.parquet").query(
        "result in ['runs', 'wickets']"
    )
    matches = [
        [aliases.get(name, name) for name in row]
        for row in decided_pdf[["team1", "team2", "winner"]].to_numpy()
    ]
    results = [
        (winner, team1 if winner == team2 else team2)
        for team1, team2, winner in matches
        if team1 != team2 and winner in (team1, team2)
    ]
    teams = sorted({team for result in results for team in result})
    win_counts = np.zeros((len(teams), len(teams)))
    for winner, loser in results:
        win_counts[teams.index(winner), teams.index(loser)] += 1

    match_counts = win_counts + win_counts.T
    log_strengths = np.zeros(len(teams))
    for _ in range(500):
        win_prob = 1 / (1 + np.exp(log_strengths[None, :] - log_strengths[:, None]))
        win_prob_vs_prior = 1 / (1 + np.exp(-log_strengths))
        gradient = (
            win_counts.sum(1)
            + 5
            - 10 * win_prob_vs_prior
            - (match_counts * win_prob).sum(1)
        )
        weights = match_counts * win_prob * (1 - win_prob)
        newton_step = np.linalg.solve(
            np.diag(weights.sum(1) + 10 * win_prob_vs_prior * (1 - win_prob_vs_prior))
            - weights,
            gradient,
        )
        log_strengths += newton_step / max(1, 4 * np.abs(newton_step).max())
    assert np.abs(gradient).max() < 1e-8

    ratings = collect_by_key(queries.team_strength_ratings(spark, folder), "team")
    assert set(ratings) == set(teams)
    for i, team in enumerate(teams):
        assert ratings[team][1:] == (
            match_counts[i].sum(),
            win_counts[i].sum(),
            pytest.approx(np.exp(log_strengths[i]), rel=0.01),
        )


def test_adjusted_rates_match_ridge_regression_solution(spark, folder):
    balls = pd.read_parquet(f"{folder}/raw_deliveries.parquet").dropna(
        subset=["batter", "bowler"]
    )
    balls = balls[balls.extras_type != "wides"]
    (batter_codes, batters), (bowler_codes, bowlers) = pd.factorize(
        balls.batter
    ), pd.factorize(balls.bowler)
    players = [("batting", name) for name in batters] + [
        ("bowling", name) for name in bowlers
    ]
    role_indices = (batter_codes, bowler_codes + len(batters))
    mean_runs = balls.batsman_runs.mean()
    normal_matrix = 120 * np.eye(len(players))
    residual_sums = np.zeros(len(players))
    for row_indices in role_indices:
        np.add.at(residual_sums, row_indices, balls.batsman_runs.to_numpy() - mean_runs)
        for col_indices in role_indices:
            np.add.at(normal_matrix, (row_indices, col_indices), 1)
    effects = np.linalg.solve(normal_matrix, residual_sums)

    ratings = collect_by_key(
        queries.opponent_adjusted_player_rates(spark, folder), "player_role", "player"
    )
    assert set(ratings) == set(players)
    for i, player in enumerate(players):
        assert ratings[player].balls == normal_matrix[i, i] - 120
        assert ratings[player].adjusted_rate == pytest.approx(
            100 * (mean_runs + effects[i]), rel=0.005
        )


def test_chase_forecasts_outperform_base_rate(spark, data_root):
    archive = Archive(spark, str(data_root / "sf0.01"))
    held_out = queries.chase_win_probability(spark, archive.inputs.path).toPandas()
    chases_df = archive.dated_matches.where(
        "result IN ('runs', 'wickets') AND method IS NULL AND target_runs IS NOT NULL"
    )
    overs_df = (
        archive.raw_deliveries.where("inning = 2")
        .select("match_id", "over")
        .distinct()
        .join(chases_df, "match_id")
    )
    is_held_out = F.col("season_standard").isin(HELD_OUT)
    chase_won = (F.col("result") == "wickets").cast("int")
    base_rate = overs_df.where(~is_held_out).agg(F.avg(chase_won)).first()[0]
    assert len(held_out) == overs_df.where(is_held_out).count()
    assert held_out.win_probability.between(0, 1).all()
    brier_score = ((held_out.win_probability - held_out.chase_won) ** 2).mean()
    assert brier_score <= 0.8 * ((base_rate - held_out.chase_won) ** 2).mean()


def test_first_innings_forecasts_outperform_training_mean(spark, data_root):
    archive = Archive(spark, str(data_root / "sf0.01"))
    held_out = queries.first_innings_forecast(spark, archive.inputs.path).toPandas()
    training_seasons = [
        row[0]
        for row in archive.match_seasons.select("season").distinct().collect()
        if row[0] not in HELD_OUT
    ]
    training = forecasts.first_innings_forecast(
        archive.dated_matches, archive.raw_deliveries, training_seasons
    ).toPandas()
    mae = (held_out.forecast_runs - held_out.final_runs).abs().mean()
    assert mae <= 0.8 * (training.final_runs.mean() - held_out.final_runs).abs().mean()


@pytest.mark.parametrize(("scale", "most_error"), [("sf0.01", 0.26), ("sf0.1", 0.235)])
def test_winner_forecasts_are_accurate_on_held_out_seasons(
    spark, data_root, scale, most_error
):
    held_out = queries.match_winner_forecast(spark, str(data_root / scale)).toPandas()
    assert held_out.team1_win_probability.between(0, 1).all()
    assert (
        (held_out.team1_win_probability - held_out.team1_won) ** 2
    ).mean() <= most_error


FORECAST_QUERIES = [
    queries.chase_win_probability,
    queries.first_innings_forecast,
    queries.match_winner_forecast,
]


@pytest.mark.parametrize("forecast", FORECAST_QUERIES)
def test_forecast_has_no_leakage_from_held_out_outcomes_or_later_overs(
    spark, sound_dir, tmp_path, forecast
):
    tables = generate_valid_league()
    held_out_ids = {
        row["id"] for row in tables["raw_matches"] if row["season"] == "2014"
    }
    for row in tables["raw_matches"]:
        if row["id"] in held_out_ids:
            row |= {"result": "wickets", "winner": row["team2"], "result_margin": 1.0}
    for row in tables["raw_deliveries"]:
        if row["match_id"] in held_out_ids and row["over"] >= 10:
            row |= {"batsman_runs": 6, "total_runs": 6, "is_wicket": 0}

    def get_early_predictions(input_dir: str) -> dict:
        df = forecast(spark, input_dir)
        key_cols = [name for name in ("match_id", "over") if name in df.columns]
        early_df = df.where("over < 10") if "over" in key_cols else df
        return {
            key: row[-1] for key, row in collect_by_key(early_df, *key_cols).items()
        }

    baseline = get_early_predictions(sound_dir)
    assert baseline and get_early_predictions(
        write_input_folder(tmp_path, **tables)
    ) == pytest.approx(baseline, abs=1e-6)


@pytest.mark.parametrize(
    ("forecast", "fallback"), list(zip(FORECAST_QUERIES, [0.5, None, 0.5], strict=True))
)
def test_forecast_handles_zero_or_one_training_match(
    spark, tmp_path, forecast, fallback
):
    matches = [
        make_match(1, target_runs=9.0, team2="Newcomers"),
        make_match(2, season="2001", target_runs=9.0),
    ]
    balls = [
        make_ball(match_id, inning=inning, over=over)
        for match_id in (1, 2)
        for inning in (1, 2)
        for over in (0, 15)
    ]
    untrained_df = forecast(
        spark,
        write_input_folder(
            tmp_path / "none", raw_matches=matches[:1], raw_deliveries=balls
        ),
    )
    assert {row[-1] for row in untrained_df.collect()} == {fallback}
    one_training_match_dir = write_input_folder(
        tmp_path / "one", raw_matches=matches, raw_deliveries=balls
    )
    predictions = forecast(spark, one_training_match_dir).collect()
    assert predictions and all(0 <= row[-1] <= 1 for row in predictions)


@pytest.mark.parametrize("forecast", FORECAST_QUERIES)
def test_forecast_is_finite_on_invalid_records(spark, awkward_dir, forecast):
    predictions = [row[-1] for row in forecast(spark, awkward_dir).collect()]
    assert predictions and np.isfinite(predictions).all()


def test_style_clusters_are_compact_converged_and_independent_of_partitioning(
    spark, data_root
):
    deliveries_df = Archive(spark, str(data_root / "sf0.01")).raw_deliveries
    clusters_df = styles.batter_style_clusters(deliveries_df)
    batters = clusters_df.toPandas()
    features = batters[list(styles.RUNS_BY_SHARE_COLUMN)]
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    labels = batters.style_group.to_numpy() - 1
    assert set(labels) == {0, 1, 2, 3} and batters.balls_faced.min() >= 100
    centroids = np.array([points[labels == label].mean(0) for label in range(4)])
    sq_distances = ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert (assigned_sq_distances <= sq_distances.min(1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.5 * (points**2).sum()
    assert sorted_rows(
        styles.batter_style_clusters(deliveries_df.repartition(7))
    ) == sorted_rows(clusters_df)


@pytest.mark.parametrize("kinds", [0, 1, 3, 4])
def test_small_input_yields_one_cluster_per_distinct_style(spark, kinds):
    balls = [
        make_ball(runs=4 if number < 10 * style else 1, batter=f"{style} {suffix}")
        for style in range(kinds)
        for suffix in "ab"
        for number in range(100)
    ]
    balls += (
        [make_ball(batter="Short")] * 99
        + [make_ball(batter="Short", extras_type="wides")]
        + [make_ball(batter=None)] * 100
    )
    assignments = collect_by_key(
        styles.batter_style_clusters(make_input_frame(spark, "raw_deliveries", balls)),
        "batter",
    )
    assert len(assignments) == 2 * kinds
    assert {row.style_group for row in assignments.values()} == set(range(1, kinds + 1))
    for style in range(kinds):
        assert assignments[f"{style} a"][1:] == assignments[f"{style} b"][1:]
        assert assignments[f"{style} a"][1:5] == (100, 0, style / 10, 0)


def _write_careers(folder, careers: list[tuple[str, str, int]], extra_balls=()) -> str:
    """Write input tables with one batting appearance per (name, team, year) entry."""
    matches = [
        make_match(match_id, season=str(year), team1=team)
        for match_id, (_, team, year) in enumerate(careers)
    ]
    balls = [
        make_ball(
            match_id, batter=name, batting_team=team, non_striker=None, bowler=None
        )
        for match_id, (name, team, _) in enumerate(careers)
    ] * 2
    return write_input_folder(
        folder, raw_matches=matches, raw_deliveries=[*balls, *extra_balls]
    )


def test_identity_resolution_merges_spellings_transfers_and_renames_but_splits_namesakes(
    spark, tmp_path
):
    careers = [
        *[
            ("AB Elm", "Owls", 2001),
            ("AB Elm", "Owls", 2002),
            ("a.b. elm ", "Owls", 2002),
        ],
        *[
            ("C Mover", "Owls", 2001),
            ("C Mover", "Hares", 2002),
            ("C Mover", "Stags", 2004),
        ],
        *[
            ("D Twin", "Owls", 2001),
            ("D Twin", "Owls", 2002),
            ("D Twin", "Hares", 2002),
        ],
        *[("E Heir", "Owls", 1980), ("E Heir", "Hares", 2010)],
        *[
            (f"Squad {number}", team, 2005)
            for number in range(8)
            for team in ("Old Voles", "New Voles")
        ],
        *[(".", "Owls", 2001), (None, "Owls", 2001)],
    ]
    invalid_balls = [
        make_ball(
            0, 2, batter="AB Elm", batting_team="Foxes", non_striker=None, bowler=None
        ),
        make_ball(999, batter="Orphan", non_striker=None, bowler=None),
    ]
    rows = queries.resolve_player_identities(
        spark, _write_careers(tmp_path / "now", careers, invalid_balls)
    ).collect()

    def get_ids(*names: str) -> set[str]:
        return {row.player_id for row in rows if row.name in names}

    assert len({(row.name, row.team, row.season) for row in rows}) == len(rows)
    assert (
        len(get_ids("AB Elm", "a.b. elm "))
        == len(get_ids("C Mover"))
        == len(get_ids("Squad 0"))
        == len(get_ids("Orphan"))
        == 1
    )
    assert len(get_ids("D Twin")) == len(get_ids("E Heir")) == 2
    assert len({row.player_id for row in rows}) == 15
    assert {row.player_name for row in rows if row.name == "a.b. elm "} == {"AB Elm"}
    assert {row.name for row in rows if row.namesakes} == {"D Twin", "E Heir"}
    assert {(row.name, row.team) for row in rows if row.is_guess} == {
        ("AB Elm", "Foxes"),
        ("Orphan", "Owls"),
    }

    extended_careers = [
        *careers,
        ("C Mover", "Adders", 2006),
        ("C Mover", "Owls", 2007),
        *[("A.B. Elm", "Owls", 2003)] * 5,
    ]
    extended_careers += [("AB Elm", "Stags", 2003)]
    random.Random(6).shuffle(extended_careers)
    extended_dir = _write_careers(tmp_path / "later", extended_careers)
    rerun = collect_by_key(
        queries.resolve_player_identities(spark, extended_dir), "name", "team", "season"
    )
    assert all(
        rerun[row.name, row.team, row.season].player_id == row.player_id
        for row in rows
        if not row.is_guess
    )


def test_player_id_is_stable_across_midseason_transfer_and_backfill(spark, tmp_path):
    def resolve_ids(*appearances: tuple[str, str]) -> set[str]:
        matches = [
            make_match(i, season=date[:4], date=date, team1=team)
            for i, (team, date) in enumerate(appearances)
        ]
        balls = [
            make_ball(i, batting_team=team, non_striker=None, bowler=None)
            for i, (team, _) in enumerate(appearances)
        ]
        input_dir = write_input_folder(
            tmp_path / "raw", raw_matches=matches, raw_deliveries=balls
        )
        return {
            row.player_id
            for row in queries.resolve_player_identities(
                spark, input_dir, str(tmp_path)
            ).collect()
        }

    transfer = [("Owls", "2005-04-01"), ("Hares", "2005-05-01")]
    assigned_ids = resolve_ids(*transfer)
    assert (
        len(assigned_ids) == 1
        and resolve_ids(*transfer, ("Stags", "2004-04-01")) == assigned_ids
    )


def test_shared_teammate_identifies_which_namesake_transferred(spark, tmp_path):
    careers = [
        (name, *team_season)
        for name in ("Twin", "Mate")
        for team_season in [("Owls", 2001), ("Stags", 2002)]
    ]
    careers.append(("Twin", "Hares", 2001))
    namesakes = collect_by_key(
        queries.resolve_player_identities(
            spark, _write_careers(tmp_path, careers)
        ).where("name = 'Twin'"),
        "team",
    )
    assert (
        namesakes["Stags"].player_id
        == namesakes["Owls"].player_id
        != namesakes["Hares"].player_id
    )


def test_winner_forecasts_are_independent_of_partitioning(spark, data_root):
    outcomes_df = Archive(spark, str(data_root / "sf0.01")).match_outcomes
    baseline, repartitioned = (
        sorted_rows(forecasts.match_winner_forecast(df))
        for df in (outcomes_df, outcomes_df.repartition(7))
    )
    assert [row[-1] for row in baseline] == pytest.approx(
        [row[-1] for row in repartitioned], abs=0.001
    )


def test_team_alias_candidates_must_share_majority_of_lineup(spark, tmp_path):
    careers = [
        *[
            (f"Squad {number}", team, 2005)
            for number in range(6)
            for team in ("Old Voles", "New Voles")
        ],
        *[
            (name, team, 2005)
            for name in ("A", "B", "C", "D", "E", ".", None)
            for team in ("Owls", "Hares")
        ],
    ]
    candidates_df = queries.team_alias_candidates(
        spark, _write_careers(tmp_path, careers, [make_ball(999)])
    )
    assert sorted_rows(candidates_df) == [("New Voles", "Old Voles", 6, 6, 6, False)]


def test_squad_overlap_recovers_approved_team_aliases(spark, data_root):
    archive = Archive(spark, str(data_root / "sf0.1"))
    team_names = {
        team
        for row in archive.raw_matches.select("team1", "team2").collect()
        for team in row
    }
    approved = {
        frozenset(alias)
        for alias in archive.inputs.table("team_aliases").collect()
        if set(alias) <= team_names
    }
    candidates = {
        frozenset(row[:2])
        for row in queries.team_alias_candidates(spark, archive.inputs.path).collect()
    }
    assert len(candidates & approved) >= 0.9 * len(candidates | approved) > 0


def test_models_return_no_rows_for_empty_input(spark, tmp_path):
    input_dir = write_input_folder(tmp_path)
    rating_queries = [
        queries.team_strength_ratings,
        queries.opponent_adjusted_player_rates,
    ]
    identity_queries = [
        queries.resolve_player_identities,
        queries.team_alias_candidates,
    ]
    assert [
        query(spark, input_dir).count()
        for query in FORECAST_QUERIES + rating_queries + identity_queries
    ] == [0] * 7
