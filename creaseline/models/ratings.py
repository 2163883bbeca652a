"""Opponent-adjusted team and player ratings.

There is one parameter per team or player. Their number grows with the data, so they stay in a DataFrame. Deliveries
and matches are aggregated once to one row per pair of opponents, and each iteration joins against those pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.cricket import is_ball_faced
from creaseline.operators.fixed_point import solve_fixed_point
from creaseline.operators.pinned import BlockCachedRows, pinned
from creaseline.plans.summaries import team_appearances
from creaseline.sources.workspace import work_table

# Every team is credited with this many wins and as many losses against an opponent of strength 1.
PRIOR_WINS = 5

# A player's effect is shrunk as if they had also played this many balls at the overall mean rate.
PRIOR_BALLS = 120

STRENGTH_TOLERANCE = 0.008
RATE_TOLERANCE = 0.004
NEGLIGIBLE_RATE = 1e-4


def filter_valid_wins(outcomes: DataFrame) -> DataFrame:
    """Keep decided matches between two different teams, one of which is the winner."""
    return outcomes.filter(F.col("losing_team") != F.col("winning_team"))


def win_probability(
    log_strength: Column, opponent_log_strength: Column | float = 0.0
) -> Column:
    """Return the probability `s / (s + t)` that strength s beats strength t, given their logarithms."""
    return 1 / (1 + F.exp(opponent_log_strength - log_strength))


def team_strengths(
    outcomes: DataFrame, tolerance: float = STRENGTH_TOLERANCE
) -> DataFrame:
    """Return each team's `matches`, `wins` and Bradley-Terry `strength`, fitted to a relative `tolerance`."""
    by_matchup = team_appearances(filter_valid_wins(outcomes)).groupBy(
        "team", "opponent"
    )
    matchups = work_table(
        by_matchup.agg(F.count("*").alias("meetings"), F.count_if("won").alias("won")),
        "meetings",
    )
    log_strength = F.col("value")
    opponent_log_strength = F.col("opposing")
    wins = F.col("wins") + PRIOR_WINS
    losses = F.col("matches") - F.col("wins") + PRIOR_WINS

    def compute_update(teams: DataFrame) -> DataFrame:
        strengths = teams.select("team", "value")
        with_strengths = matchups.join(strengths, "team").join(
            strengths.toDF("opponent", "opposing"), "opponent"
        )
        expected_wins = with_strengths.groupBy("team").agg(
            F.sum(
                F.col("meetings") * win_probability(log_strength, opponent_log_strength)
            ).alias("forecast")
        )
        residual = (
            wins - F.col("forecast") - 2 * PRIOR_WINS * win_probability(log_strength)
        )
        actual_odds = wins / losses
        expected_odds = F.try_divide(wins - residual, losses + residual)
        # The curvature from the prior alone bounds the remaining error in a team's value.
        prior_curvature = (
            2
            * PRIOR_WINS
            * win_probability(log_strength)
            * win_probability(-log_strength)
        )
        # Both teams in a match are updated simultaneously, so each takes half of its correction.
        step = F.log(F.try_divide(actual_odds, expected_odds)) / 2
        return teams.join(expected_wins, "team").withColumns(
            {"step": step, "error": F.try_divide(F.abs(residual), prior_curvature)}
        )

    team_totals = matchups.groupBy("team").agg(
        F.sum("meetings").alias("matches"), F.sum("won").alias("wins")
    )
    initial_state = team_totals.withColumns(
        {"value": F.log(wins / losses), "weight": wins / (wins + losses) * losses}
    )
    return solve_fixed_point(initial_state, compute_update, tolerance).select(
        "team", "matches", "wins", F.exp(log_strength).alias("strength")
    )


def _fit_player_effects(
    matchups: BlockCachedRows, role: str, opponents: DataFrame, mean: float
) -> DataFrame:
    """Return balls, runs and fitted `effect` per player in `role`, given the opposing role's names and effects."""
    _, opponent_effect_col = opponents.columns
    residual = F.col("runs") - (mean + F.col(opponent_effect_col)) * F.col("balls")
    return (
        matchups.attach(opponents)
        .groupBy(role)
        .agg(
            F.sum("balls").alias("balls"),
            F.sum("runs").alias("runs"),
            (F.sum(residual) / (F.sum("balls") + PRIOR_BALLS)).alias("effect"),
        )
    )


def _fit_adjusted_rates(
    matchups: DataFrame,
    by_batter: BlockCachedRows,
    by_bowler: BlockCachedRows,
    tolerance: float,
) -> DataFrame:
    mean = matchups.agg(F.sum("runs") / F.sum("balls")).first()[0] or 0.0

    def fit_batter_effects(bowlers: DataFrame) -> DataFrame:
        return _fit_player_effects(
            by_bowler, "batter", bowlers.select("bowler", "value"), mean
        )

    def compute_update(bowlers: DataFrame) -> DataFrame:
        refitted = _fit_player_effects(
            by_batter,
            "bowler",
            fit_batter_effects(bowlers).select("batter", "effect"),
            mean,
        )
        step = F.col("effect") - F.col("value")
        # The error in any effect is bounded by the largest bowler residual divided by the prior balls.
        error = F.abs(step) * F.col("weight") / PRIOR_BALLS
        return bowlers.join(refitted.select("bowler", "effect"), "bowler").withColumns(
            {"step": step, "error": error}
        )

    def compute_rates(bowlers: DataFrame) -> DataFrame:
        batting = fit_batter_effects(bowlers).select(
            F.lit("batting"), "batter", "balls", "runs", "effect"
        )
        effects = batting.union(
            bowlers.select(F.lit("bowling"), "bowler", "balls", "runs", "value")
        )
        adjusted = effects.withColumn("effect", 100 * (mean + F.col("effect")))
        return work_table(
            adjusted.toDF("player_role", "player", "balls", "runs", "adjusted_rate"),
            "rates",
        )

    bowlers = matchups.groupBy("bowler").agg(
        F.sum("balls").alias("balls"), F.sum("runs").alias("runs")
    )
    bowlers = bowlers.withColumns(
        {"weight": F.col("balls") + PRIOR_BALLS, "value": F.lit(0.0)}
    )
    # The solver's tolerance is absolute, so scale it by the smallest rate. Estimate that first, then check the fit.
    assumed_min_rate = abs(mean) / 2
    while True:
        bowlers = solve_fixed_point(
            bowlers, compute_update, tolerance * max(assumed_min_rate, NEGLIGIBLE_RATE)
        )
        result = compute_rates(bowlers)
        min_rate = (result.agg(F.min(F.abs("adjusted_rate"))).first()[0] or 0.0) / 100
        if min_rate >= assumed_min_rate or assumed_min_rate <= NEGLIGIBLE_RATE:
            return result
        assumed_min_rate = min_rate / 2


def opponent_adjusted_rates(
    deliveries: DataFrame, tolerance: float = RATE_TOLERANCE
) -> DataFrame:
    """Compute opponent-adjusted runs per 100 balls for each batter and bowler, to a relative `tolerance`.

    Runs per ball are modelled as the overall mean plus a batter effect and a bowler effect, fitted by ridge
    regression. Batter effects have a closed form given the bowler effects, so only the latter are iterated on.
    """
    balls_faced = deliveries.dropna(subset=["batter", "bowler"]).filter(is_ball_faced())
    # Teammates face the same opponents, so co-locate their matchups. Teams are not part of the model.
    team_hashes = [
        F.min(F.hash(f"{side}_team")).alias(f"{side}_side")
        for side in ("batting", "bowling")
    ]
    totals = F.count("*").alias("balls"), F.sum("batsman_runs").alias("runs")
    matchups = work_table(
        balls_faced.groupBy("batter", "bowler").agg(*totals, *team_hashes), "duels"
    )
    with (
        pinned(
            matchups.drop("bowling_side"), "batter", "batting_side", spread_by="bowler"
        ) as by_batter,
        pinned(
            matchups.drop("batting_side"), "bowler", "bowling_side", spread_by="batter"
        ) as by_bowler,
    ):
        return _fit_adjusted_rates(matchups, by_batter, by_bowler, tolerance)
