"""Innings scorecards: batting order, scores, dismissals and bowling figures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions import cricket
from creaseline.functions.aggregates import total
from creaseline.operators.reshape import explode_rows, union_by_name
from creaseline.schemas import INNINGS_KEY


def _aggregate_batting_totals(deliveries: DataFrame) -> DataFrame:
    """Aggregate by innings, batter, dismissal status and kind. Duplicate rows are combined before the shuffle."""
    roles = [
        {"player": F.col("batter"), "strikes": True, "is_out": False},
        {"player": F.col("non_striker"), "strikes": False, "is_out": False},
        {
            "player": F.col("player_dismissed"),
            "strikes": False,
            "is_out": cricket.is_dismissal(),
        },
    ]
    balls = deliveries.withColumns(
        {"position": cricket.ball_position(), "is_faced": cricket.is_ball_faced()}
    )
    is_striker = F.col("strikes")
    dismissal_kind = F.when(F.col("is_out"), F.col("dismissal_kind"))
    grouped = (
        balls.select("*", explode_rows(roles))
        .dropna(subset="player")
        .groupBy(
            *INNINGS_KEY,
            F.lit("batting").alias("player_role"),
            "is_out",
            dismissal_kind.alias("kind"),
            "player",
        )
    )
    return grouped.agg(
        F.min("position").alias("first_seen"),
        F.min(F.when(is_striker, F.col("position"))).alias("first_strike"),
        total(F.when(is_striker, F.col("batsman_runs"))).alias("runs"),
        F.count_if(is_striker & F.col("is_faced")).alias("balls"),
    )


def _aggregate_bowling_figures(deliveries: DataFrame) -> DataFrame:
    """Aggregate bowling figures per innings and bowler, splitting longer innings into 20-over buckets.

    Counting maidens requires per-over totals. Conditional aggregation pivots these into columns, so the shuffle
    carries one row per bowler and bucket instead of one per over.
    """
    overs_per_bucket = cricket.OVERS_PER_INNINGS
    balls = deliveries.dropna(subset="bowler").select(
        *INNINGS_KEY,
        F.col("bowler").alias("player"),
        F.floor(F.col("over") / overs_per_bucket).alias("page"),
        F.pmod(F.zeroifnull("over"), overs_per_bucket).alias("over_on_page"),
        cricket.ball_position().alias("position"),
        cricket.runs_conceded().alias("conceded"),
        cricket.is_legal_ball().alias("is_legal"),
        cricket.is_bowler_wicket().alias("is_credited"),
    )
    over_conditions = [
        F.col("over_on_page") == over for over in range(overs_per_bucket)
    ]
    over_runs = [
        total(F.when(in_over, F.col("conceded")).otherwise(0))
        for in_over in over_conditions
    ]
    over_balls = [
        F.count_if(in_over & F.col("is_legal")) for in_over in over_conditions
    ]
    maidens = [
        (legal_balls >= cricket.BALLS_PER_OVER) & (runs == 0)
        for legal_balls, runs in zip(over_balls, over_runs, strict=True)
    ]
    bowling_figures = balls.groupBy(
        *INNINGS_KEY, F.lit("bowling").alias("player_role"), "page", "player"
    ).agg(
        F.min("position").alias("first_seen"),
        F.count_if("is_credited").alias("wickets"),
        sum(is_maiden.cast("int") for is_maiden in maidens).alias("maidens"),
        sum(over_runs).alias("runs"),
        sum(over_balls).alias("balls"),
    )
    return bowling_figures.drop("page")


def match_scorecards(deliveries: DataFrame) -> DataFrame:
    """Return one row per innings, role and player, numbered in order of appearance with the striker first on ties.

    A maiden is an over of six or more legal balls from one bowler with no runs conceded. Dismissal columns are null
    in bowling rows; wickets and maidens are null in batting rows.
    """
    is_batting = F.col("player_role") == "batting"
    partition_cols = [*INNINGS_KEY, "player_role"]
    dismissal_position = F.when(F.col("is_out"), F.col("first_seen"))
    first_dismissal = F.min(
        F.when(
            dismissal_position.isNotNull(),
            F.struct(dismissal_position, F.isnull("kind"), "kind"),
        )
    )
    totals = union_by_name(
        [_aggregate_batting_totals(deliveries), _aggregate_bowling_figures(deliveries)]
    ).withColumn("inning", F.col("inning").cast("bigint"))
    # Repartition once so the aggregation and the ranking window share a single shuffle.
    player_totals = (
        totals.repartition(*partition_cols)
        .groupBy(*partition_cols, "player")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.min("first_seen")
            .eqNullSafe(F.min("first_strike"))
            .alias("opens_on_strike"),
            F.sum("runs").alias("runs"),
            F.sum("balls").alias("balls"),
            F.when(is_batting, first_dismissal.isNotNull()).alias("dismissed"),
            first_dismissal["kind"].alias("how_out"),
            F.sum("wickets").alias("wickets"),
            F.sum("maidens").alias("maidens"),
        )
    )
    window = Window.partitionBy(*partition_cols).orderBy(
        "first_seen", F.desc("opens_on_strike"), "player"
    )
    appearance_order = F.row_number().over(window).cast("bigint").alias("place")
    return player_totals.select(
        *partition_cols,
        "player",
        appearance_order,
        "runs",
        "balls",
        "dismissed",
        "how_out",
        "wickets",
        "maidens",
    )
