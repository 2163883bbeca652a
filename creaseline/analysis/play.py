"""Analyses that need a finer grain than the summary tables: overs, partnerships, matchups and venues."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions import cricket
from creaseline.functions.rates import ratio
from creaseline.operators.distributions import describe
from creaseline.operators.placement import brought_together, in_detail
from creaseline.operators.reshape import alias_columns
from creaseline.plans.summaries import first_innings_scores
from creaseline.schemas import INNINGS_KEY
from creaseline.sources.workspace import work_table

# Nearly every batting pair row forms its own aggregation group, so a task fits far fewer of them than deliveries.
PARTNERSHIPS_PER_TASK = 100_000


def batter_bowler_matchups(deliveries: DataFrame) -> DataFrame:
    """Return head-to-head statistics for each batter-bowler pair."""
    is_striker_out = cricket.is_bowler_wicket() & (
        F.col("player_dismissed") == F.col("batter")
    )
    matchups = (
        deliveries.dropna(subset=["batter", "bowler"])
        .groupBy("batter", "bowler")
        .agg(
            F.count_distinct("match_id").alias("matches"),
            F.count_if(cricket.is_ball_faced()).alias("balls_faced"),
            F.sum("batsman_runs").alias("runs"),
            F.count_if(cricket.is_four() | cricket.is_six()).alias("boundaries"),
            F.count_if(cricket.is_dot_ball()).alias("dot_balls"),
            F.count_if(is_striker_out).alias("wickets"),
        )
    )
    return matchups.withColumn("strike_rate", cricket.STRIKE_RATE.exact())


def running_score(deliveries: DataFrame) -> DataFrame:
    """Return runs and wickets per over with cumulative innings totals, aggregating by over before the window."""
    overs = deliveries.groupBy(
        *[F.col(name).cast("bigint").alias(name) for name in (*INNINGS_KEY, "over")]
    ).agg(
        F.sum("total_runs").alias("over_runs"),
        F.sum("is_wicket").alias("over_wickets"),
        F.count_if(cricket.is_legal_ball()).alias("over_legal_balls"),
    )
    window = Window.partitionBy(*INNINGS_KEY).orderBy("over")
    totals = {
        f"{name}_so_far": F.sum(f"over_{name}").over(window)
        for name in ("runs", "wickets", "legal_balls")
    }
    return overs.withColumns(totals).drop("over_legal_balls")


def innings_progress(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return `running_score` with the run rate and, for the second innings, the runs still needed."""
    runs = F.col("runs_so_far")
    progress = running_score(deliveries).join(
        matches.select("match_id", "target_runs"), "match_id", "left"
    )
    return progress.withColumns(
        {
            "run_rate": ratio(
                runs, F.col("legal_balls_so_far"), cricket.BALLS_PER_OVER
            ),
            "runs_needed": F.when(F.col("inning") == 2, F.col("target_runs") - runs),
        }
    ).drop("target_runs")


def _aggregate_by_batting_pair(
    balls: DataFrame, by: list[str], **extras: Column
) -> DataFrame:
    return balls.groupBy(*INNINGS_KEY, *by, "batter", "non_striker").agg(
        F.sum("runs").alias("runs"),
        F.sum("legal_balls").alias("legal_balls"),
        F.bool_and("unbroken").alias("unbroken"),
        *alias_columns(extras),
    )


def _aggregate_partnerships(balls: DataFrame) -> DataFrame:
    """Aggregate deliveries to one row per innings and batting pair."""
    position = cricket.ball_position()
    return _aggregate_by_batting_pair(
        balls,
        by=[],
        has_unplaced_ball=F.bool_or(position.isNull()),
        first_ball=F.min(position),
        last_ball=F.max(position),
        first_wicket=F.min(F.when(~F.col("unbroken"), position)),
    )


def _find_irregular_matches(pair_totals: DataFrame) -> DataFrame:
    """Return ids of matches where a pair may span multiple partnerships, e.g. by batting on after a wicket."""
    preceding_window = (
        Window.partitionBy(*INNINGS_KEY)
        .orderBy("last_ball")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_after_wicket = F.col("first_wicket") < F.col("last_ball")
    spans_other_wicket = F.max("first_wicket").over(preceding_window) >= F.col(
        "first_ball"
    )
    flagged = pair_totals.withColumn(
        "may_split",
        continues_after_wicket | spans_other_wicket | F.col("has_unplaced_ball"),
    )
    return flagged.filter("may_split").select("match_id").distinct()


def batting_partnerships(deliveries: DataFrame) -> DataFrame:
    """Split each innings into partnerships at its wickets. A wicket delivery belongs to the partnership it ends.

    Deliveries are pre-aggregated by batting pair before any shuffle. Each pair maps to one partnership unless a wicket
    falls partway through its deliveries; only matches where that may happen are shuffled at delivery grain. For
    skewed matches, duplicate deliveries are aggregated first, so no task sorts an oversized innings regardless of how
    many times its rows were loaded.
    """
    balls = deliveries.withColumn("inning", F.col("inning").cast("bigint")).select(
        *INNINGS_KEY,
        "over",
        "ball",
        "batter",
        "non_striker",
        F.col("total_runs").alias("runs"),
        cricket.is_legal_ball().cast("int").alias("legal_balls"),
        (F.col("is_wicket") != 1).alias("unbroken"),
    )
    # Normalize the pair order, since a partnership does not depend on who is on strike.
    pair_cols = "batter", "non_striker"
    normalized = balls.withColumns(
        {"batter": F.least(*pair_cols), "non_striker": F.greatest(*pair_cols)}
    )
    pair_totals = work_table(_aggregate_partnerships(normalized), "stands")
    # Each match has either delivery rows, ordered by `over` and `ball`, or pair totals, ordered by `last_ball`.
    mixed_grain = in_detail(
        pair_totals, normalized, _find_irregular_matches(pair_totals)
    ).select(*balls.columns, "last_ball")
    order_cols = ["over", "ball", "last_ball"]
    innings = brought_together(
        mixed_grain,
        INNINGS_KEY,
        partial(_aggregate_by_batting_pair, by=order_cols),
        PARTNERSHIPS_PER_TASK,
    )
    # Wickets sort last within a position, so a partnership can only end after that position's last row.
    window = Window.partitionBy(*INNINGS_KEY).orderBy(
        *order_cols, F.desc_nulls_first("unbroken")
    )
    position = F.struct(*order_cols)
    is_new_partnership = ~F.lag("unbroken").over(window) & ~position.eqNullSafe(
        F.lag(position).over(window)
    )
    flagged = innings.withColumn("begins", is_new_partnership)
    numbered = flagged.withColumn(
        "partnership_number", F.count_if("begins").over(window) + 1
    )
    return (
        _aggregate_by_batting_pair(numbered, ["partnership_number"])
        .groupBy(*INNINGS_KEY, "partnership_number")
        .agg(
            F.sort_array(
                F.array_union(F.collect_set("batter"), F.collect_set("non_striker"))
            ).alias("players"),
            F.sum("runs").alias("runs"),
            F.sum("legal_balls").alias("legal_balls"),
            F.bool_and("unbroken").alias("unbroken"),
        )
    )


def venue_scoring_profile(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the chase win percentage and first-innings score statistics of decided matches per standardized venue."""
    match_results = matches.select(
        "match_id", F.col("venue_standard").alias("venue"), "result"
    )
    decided_count = F.count_if(cricket.is_decided())
    venues = match_results.groupBy("venue").agg(
        F.count("*").alias("matches"),
        decided_count.alias("decided_matches"),
        ratio(F.count_if(F.col("result") == "wickets"), decided_count, 100).alias(
            "chase_win_percentage"
        ),
    )
    scores = match_results.filter(cricket.is_decided()).join(
        first_innings_scores(deliveries), "match_id"
    )
    return venues.join(
        describe(scores, ["venue"], "first_innings_runs"), "venue", "left"
    ).select(
        *venues.columns,
        F.coalesce("value_count", F.lit(0)).alias("scored_innings"),
        F.col("mean").alias("average_score"),
        F.col("p50").alias("median_score"),
        F.col("maximum").cast("bigint").alias("highest_score"),
    )
