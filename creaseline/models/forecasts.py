"""Forecasting models trained on earlier seasons and applied to held-out seasons."""

import sys
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.analysis.play import running_score
from creaseline.functions import cricket
from creaseline.functions.aggregates import total
from creaseline.models.ratings import filter_valid_wins, team_strengths, win_probability
from creaseline.sources.workspace import work_table

HELD_OUT_SEASONS = ("2012", "2013", "2014")

HALFWAY_OVER = 10
INNINGS_BALLS = cricket.OVERS_PER_INNINGS * cricket.BALLS_PER_OVER

# Bad records can contain arbitrary values. Counts are scaled almost linearly up to about this value and
# logarithmically beyond it, which limits the influence of outliers on a fit without clipping them.
DAMPING_SCALE = 3 * INNINGS_BALLS


def _signed_log_scale(count: Column) -> Column:
    return F.signum(count) * DAMPING_SCALE * F.log1p(F.abs(count) / DAMPING_SCALE)


def _invert_signed_log_scale(value: Column) -> Column:
    max_float = sys.float_info.max
    return _clamp(
        F.signum(value) * DAMPING_SCALE * F.expm1(F.abs(value) / DAMPING_SCALE),
        -max_float,
        max_float,
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [`low`, `high`]. Null maps to `low` and NaN to `high`."""
    return F.least(
        F.greatest(value.cast("double"), F.lit(float(low))), F.lit(float(high))
    )


def _training_rows(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    return (
        df.filter(~F.col("held_out"))
        .select(array_to_vector(F.array(*features)), label)
        .toDF("features", "label")
    )


def _linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Build a fitted model's linear predictor as a column expression, so scoring needs no UDF."""
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    return sum((weight * feature for weight, feature in terms), F.lit(model.intercept))


def _chase_features() -> list[Column]:
    """Build features from runs needed, balls left and wickets lost, scaled by the variability of the remaining play."""
    balls_left = _clamp(
        INNINGS_BALLS - (F.col("over") + 1) * cricket.BALLS_PER_OVER, 0, INNINGS_BALLS
    )
    runs_needed = _signed_log_scale(_clamp(F.col("runs_needed"), 0, sys.float_info.max))
    wicket_fraction = (
        _clamp(F.col("wickets_lost"), 0, cricket.WICKETS_PER_INNINGS)
        / cricket.WICKETS_PER_INNINGS
    )
    scale = F.sqrt(balls_left + cricket.BALLS_PER_OVER)
    terms = [
        runs_needed - balls_left,
        balls_left,
        balls_left * wicket_fraction * wicket_fraction,
        wicket_fraction,
    ]
    return [term / scale for term in terms]


def chase_win_probability(
    matches: DataFrame,
    deliveries: DataFrame,
    held_out_seasons: Sequence[str] = HELD_OUT_SEASONS,
) -> DataFrame:
    """Predict win probability after each over of a held-out chase, using logistic regression on earlier chases."""
    chases = matches.filter(
        cricket.is_decided() & F.isnull("method") & F.isnotnull("target_runs")
    )
    chase_states = (
        running_score(deliveries.filter(F.col("inning") == 2))
        .join(chases, "match_id")
        .select(
            "match_id",
            "over",
            (F.col("target_runs") - F.col("runs_so_far")).alias("runs_needed"),
            F.col("wickets_so_far").alias("wickets_lost"),
            (F.col("result") == "wickets").alias("chase_won"),
            F.col("season_standard").isin(*held_out_seasons).alias("held_out"),
        )
    )
    output_cols = chase_states.drop("held_out").columns
    df = work_table(chase_states, "chases")
    features = _chase_features()
    train_df = _training_rows(df, features, F.col("chase_won").cast("double"))
    if train_df.isEmpty():
        return df.select(*output_cols, F.lit(0.5).alias("win_probability"))
    model = LogisticRegression(regParam=1e-4, tol=1e-5, family="binomial").fit(train_df)
    return df.filter("held_out").select(
        *output_cols,
        win_probability(_linear_score(model, features)).alias("win_probability"),
    )


def first_innings_forecast(
    matches: DataFrame,
    deliveries: DataFrame,
    held_out_seasons: Sequence[str] = HELD_OUT_SEASONS,
) -> DataFrame:
    """Predict the final score of each held-out first innings, using linear regression on the state after ten overs."""
    is_first_half = F.col("over") < HALFWAY_OVER
    runs = F.col("total_runs")
    innings = (
        deliveries.filter(F.col("inning") == 1)
        .groupBy("match_id")
        .agg(
            total(F.when(is_first_half, runs)).alias("halfway_runs"),
            total(F.when(is_first_half, F.col("is_wicket"))).alias("halfway_wickets"),
            F.sum(runs).alias("final_runs"),
            F.count_if(is_first_half).alias("early_balls"),
            F.count_if(is_first_half & cricket.is_dot_ball()).alias("early_dots"),
            F.count_if(is_first_half & (cricket.is_four() | cricket.is_six())).alias(
                "early_boundaries"
            ),
            (F.bool_or(is_first_half) & F.bool_or(~is_first_half)).alias(
                "has_both_halves"
            ),
        )
    )
    completed = matches.filter(
        F.col("result").isin(*cricket.DECIDED_RESULTS, "tie") & F.isnull("method")
    )
    held_out_flags = completed.select(
        "match_id", F.col("season_standard").isin(*held_out_seasons).alias("held_out")
    )
    df = work_table(
        innings.filter("has_both_halves").join(held_out_flags, "match_id"),
        "first-innings",
    )

    output_cols = ["match_id", "halfway_runs", "halfway_wickets", "final_runs"]
    feature_cols = [
        "halfway_runs",
        "halfway_wickets",
        "early_balls",
        "early_dots",
        "early_boundaries",
    ]
    features = [_signed_log_scale(F.col(name)) for name in feature_cols]
    scaled_remaining_runs = _signed_log_scale(
        F.col("final_runs") - F.col("halfway_runs")
    )
    train_df = _training_rows(df, features, scaled_remaining_runs)
    if train_df.isEmpty():
        return df.select(
            *output_cols, F.lit(None).cast("double").alias("forecast_runs")
        )
    model = LinearRegression(regParam=0.1, solver="normal").fit(train_df)
    forecast = F.col("halfway_runs") + _invert_signed_log_scale(
        _linear_score(model, features)
    )
    return df.filter("held_out").select(*output_cols, forecast.alias("forecast_runs"))


def match_winner_forecast(
    outcomes: DataFrame, held_out_seasons: Sequence[str] = HELD_OUT_SEASONS
) -> DataFrame:
    """Predict the probability that `team1` wins each held-out match, using team strengths fitted on other seasons.

    Teams absent from the training seasons default to average strength.
    """
    is_held_out = F.col("season_label").isin(*held_out_seasons)
    strengths = team_strengths(outcomes.filter(~is_held_out)).select("team", "strength")
    matches = filter_valid_wins(outcomes.filter(is_held_out))
    for team_col in ("team1", "team2"):
        matches = matches.join(
            strengths.toDF(team_col, f"{team_col}_strength"), team_col, "left"
        )
    strength1, strength2 = (
        F.coalesce(f"{team_col}_strength", F.lit(1.0))
        for team_col in ("team1", "team2")
    )
    return matches.select(
        "match_id",
        "team1",
        "team2",
        (F.col("winning_team") == F.col("team1")).alias("team1_won"),
        (strength1 / (strength1 + strength2)).alias("team1_win_probability"),
    )
