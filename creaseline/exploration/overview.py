"""Summary statistics for the raw tables, using labels as recorded, without trimming, renaming or filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions import cricket
from creaseline.functions.aggregates import label_of_largest, total
from creaseline.functions.rates import ratio
from creaseline.operators.joins import attach
from creaseline.operators.ranking import add_row_numbers
from creaseline.operators.reshape import (
    explode_rows,
    aggregate_metrics,
    alias_columns,
    union_by_name,
    value_counts,
)
from creaseline.schemas import DELIVERY_PLAYER_COLUMNS, MATCH_TEAM_COLUMNS
from creaseline.sources.workspace import materialize

ROLE_COLUMNS = {
    "batters": "batter",
    "bowlers": "bowler",
    "non_strikers": "non_striker",
    "dismissed_players": "player_dismissed",
    "fielders": "fielder",
    "award_winners": "player_of_match",
}
COUNTED_MATCH_FIELDS = [
    "season",
    "match_type",
    "result",
    "toss_decision",
    "venue",
    "city",
    "venue_without_city",
]


def player_mentions(raw_matches: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Return `value_counts` for the non-null names in all six player columns."""
    counts = [
        value_counts(raw_deliveries, DELIVERY_PLAYER_COLUMNS),
        value_counts(raw_matches, ["player_of_match"]),
    ]
    return union_by_name(counts).filter(F.col("value").isNotNull())


def dataset_overview(raw_matches: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Return scoring totals and counts of matches, teams, players by role and semantically meaningful nulls."""
    result = F.col("result")
    wicket_flag = F.col("is_wicket")
    no_player_dismissed = F.isnull("player_dismissed")
    match_metrics = {
        "matches": F.count("*"),
        "seasons": F.count_distinct("season"),
        "ties": F.count_if(result == "tie"),
        "no_results": F.count_if(result == "no result"),
        "super_over_matches": F.count_if(F.col("super_over") == "Y"),
        "rain_method_matches": F.count_if(F.col("method") == "D/L"),
        "no_result_without_winner": F.count_if(
            (result == "no result") & F.isnull("winner")
        ),
        "undecided_without_margin": F.count_if(
            result.isin(*cricket.UNDECIDED_RESULTS) & F.isnull("result_margin")
        ),
    }
    delivery_metrics = {
        "deliveries": F.count("*"),
        "total_runs": total("total_runs"),
        "batter_runs": total("batsman_runs"),
        "extras": total("extra_runs"),
        "fours": F.count_if(cricket.is_four()),
        "sixes": F.count_if(cricket.is_six()),
        "non_wicket_without_player": F.count_if(
            (wicket_flag == 0) & no_player_dismissed
        ),
        "wicket_without_player": F.count_if((wicket_flag == 1) & no_player_dismissed),
        "extras_without_type": F.count_if(
            (F.col("extra_runs") > 0) & F.isnull("extras_type")
        ),
    }
    player_metrics = {
        role: F.count_if(F.col("column_name") == column)
        for role, column in ROLE_COLUMNS.items()
    }
    teams = raw_matches.select(F.explode(F.array("team1", "team2")).alias("team"))
    return union_by_name(
        [
            aggregate_metrics(raw_matches, match_metrics),
            aggregate_metrics(teams, {"teams": F.count_distinct("team")}),
            aggregate_metrics(
                player_mentions(raw_matches, raw_deliveries),
                player_metrics | {"players": F.count_distinct("value")},
            ),
            aggregate_metrics(raw_deliveries, delivery_metrics),
        ]
    ).toDF("measure", "amount")


def label_frequencies(raw_matches: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Return value frequencies for categories, venues, cities and venues with a missing city."""
    matches = raw_matches.withColumn(
        "venue_without_city", F.when(F.isnull("city"), F.col("venue"))
    )
    counts = union_by_name(
        [
            value_counts(matches, COUNTED_MATCH_FIELDS),
            value_counts(raw_deliveries, ["dismissal_kind"]),
        ]
    )
    label_counts = materialize(
        counts.toDF("field_name", "label", "row_count").filter(F.isnotnull("label"))
    )
    field_totals = label_counts.groupBy("field_name").agg(
        F.sum("row_count").alias("field_rows")
    )
    shares = attach(label_counts, field_totals, ["field_name"]).select(
        *label_counts.columns,
        ratio(F.col("row_count"), F.col("field_rows"), 100).alias("share_percent")
    )
    return add_row_numbers(shares, ["field_name"], [F.desc("row_count"), "label"])


def season_calendar(dated_matches: DataFrame) -> DataFrame:
    """Return each raw season label with its standardized form and date range, numbered chronologically."""
    seasons = dated_matches.groupBy(
        "season_raw", "season_standard", "season_start_year"
    ).agg(
        F.count("*").alias("matches"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
        F.sort_array(F.collect_set(F.col("match_year").cast("bigint"))).alias(
            "observed_years"
        ),
    )
    return add_row_numbers(
        seasons, [], [F.asc_nulls_last("first_date"), "season_raw"], "season_order"
    )


def season_scoring(raw_matches: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Aggregate matches, runs, extras and bowler wickets by raw season label."""
    aggregations = {
        "total_runs": F.sum("total_runs"),
        "batter_runs": F.sum("batsman_runs"),
        "extras": F.sum("extra_runs"),
        "bowler_wickets": F.count_if(cricket.is_bowler_wicket()),
    }
    match_totals = raw_deliveries.groupBy(F.col("match_id").alias("id")).agg(
        *alias_columns(aggregations)
    )
    return (
        raw_matches.join(match_totals, "id", "left")
        .groupBy("season")
        .agg(
            F.count("*").alias("matches"),
            *[total(name).alias(name) for name in aggregations]
        )
    )


def _aggregate_team_counts(raw_matches: DataFrame) -> DataFrame:
    role = F.col("role")
    team_roles = raw_matches.select(
        explode_rows({"role": name, "team": F.col(name)} for name in MATCH_TEAM_COLUMNS)
    )
    matches_played = F.count_if(role.isin("team1", "team2"))
    wins = F.count_if(role == "winner")
    return (
        team_roles.filter(F.isnotnull("team"))
        .groupBy("team")
        .agg(
            matches_played.alias("matches_played"),
            wins.alias("wins"),
            F.count_if(role == "toss_winner").alias("toss_wins"),
            (matches_played - wins).alias("losses_or_no_result"),
            ratio(wins, matches_played, 100).alias("win_percentage"),
        )
    )


def raw_team_records(raw_matches: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Aggregate matches, wins, runs and wickets by raw team name. Win percentage is based on all matches played."""
    batting = raw_deliveries.select(F.col("batting_team").alias("team"), "total_runs")
    bowling = raw_deliveries.select(
        F.col("bowling_team").alias("team"),
        cricket.is_bowler_wicket().alias("took_one"),
    )
    scoring_totals = (
        union_by_name([batting, bowling])
        .groupBy("team")
        .agg(
            F.sum("total_runs").alias("total_runs"),
            F.count_if("took_one").alias("bowler_wickets"),
        )
    )
    team_stats = _aggregate_team_counts(raw_matches).join(
        scoring_totals, "team", "full"
    )
    return team_stats.fillna(
        0,
        [name for name in team_stats.columns if name not in ("team", "win_percentage")],
    )


def extras_dismissal_crosstab(raw_deliveries: DataFrame) -> DataFrame:
    """Count deliveries by extras type and dismissal kind, with legality, ball numbers above six and fielder counts."""
    is_legal = cricket.is_legal_ball().alias("is_legal_delivery")
    return raw_deliveries.groupBy("extras_type", "dismissal_kind").agg(
        is_legal,
        F.count("*").alias("row_count"),
        F.count_if(F.col("ball") > cricket.BALLS_PER_OVER).alias("balls_above_six"),
        F.count("fielder").alias("fielder_present"),
        F.count_if(F.isnull("fielder")).alias("fielder_missing"),
    )


def _aggregate_batter_runs(raw_deliveries: DataFrame) -> DataFrame:
    return (
        raw_deliveries.filter(F.isnotnull("batter"))
        .groupBy(F.col("batter").alias("player"))
        .agg(
            F.sum("batsman_runs").alias("batter_runs"),
            F.count_if(cricket.is_four()).alias("fours"),
            F.count_if(cricket.is_six()).alias("sixes"),
        )
    )


def _aggregate_bowler_wickets(raw_deliveries: DataFrame) -> DataFrame:
    wickets = raw_deliveries.filter(
        F.isnotnull("bowler") & F.col("dismissal_kind").isin(*cricket.BOWLER_DISMISSALS)
    )
    return wickets.groupBy(F.col("bowler").alias("player")).agg(
        F.count("*").alias("bowler_wickets")
    )


def aligned_leaderboards(
    raw_matches: DataFrame, raw_deliveries: DataFrame, length: int = 15
) -> DataFrame:
    """Combine the run, wicket and award leaderboards into one row per player, with nulls where a player is unranked."""
    awards_by_player = raw_matches.filter(F.isnotnull("player_of_match")).groupBy(
        F.col("player_of_match").alias("player")
    )
    totals_by_metric = {
        "batter_runs": _aggregate_batter_runs(raw_deliveries),
        "bowler_wickets": _aggregate_bowler_wickets(raw_deliveries),
        "awards": awards_by_player.agg(F.count("*").alias("awards")),
    }
    leaders = union_by_name(
        players.orderBy(F.desc(metric), "player").limit(length)
        for metric, players in totals_by_metric.items()
    )
    return leaders.groupBy("player").agg(
        *[F.max(name).alias(name) for name in leaders.columns if name != "player"]
    )


def super_over_matches(raw_matches: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Return matches flagged as having a super over, with their recorded super over innings and runs."""
    super_over_deliveries = raw_deliveries.filter(
        F.col("inning") > cricket.REGULAR_INNINGS
    )
    super_over_totals = super_over_deliveries.groupBy(
        F.col("match_id").alias("id")
    ).agg(
        F.count_distinct("inning").alias("super_over_innings"),
        F.sum("total_runs").alias("super_over_runs"),
    )
    flagged_matches = raw_matches.filter(F.col("super_over") == "Y")
    match_details = flagged_matches.select(
        "id", "season", "date", "team1", "team2", "winner", "result"
    )
    return match_details.join(super_over_totals, "id", "left").fillna(
        0, ["super_over_innings", "super_over_runs"]
    )


def exploration_findings(
    raw_matches: DataFrame, raw_deliveries: DataFrame
) -> DataFrame:
    """Return the top season, venue, team or player for each key metric, along with the metric value."""
    frequency_columns = {
        "busiest_season": F.col("season"),
        "busiest_venue": F.col("venue"),
        "most_wins": F.col("winner"),
        "most_awards": F.col("player_of_match"),
    }
    metric_dfs = [
        value_counts(
            raw_matches.select(*alias_columns(frequency_columns)),
            list(frequency_columns),
        ),
        _aggregate_team_counts(raw_matches).select(
            F.lit("best_win_percentage"), "team", "win_percentage"
        ),
        _aggregate_batter_runs(raw_deliveries).select(
            F.lit("most_runs"), "player", "batter_runs"
        ),
        _aggregate_bowler_wickets(raw_deliveries).select(
            F.lit("most_wickets"), "player", "bowler_wickets"
        ),
    ]
    candidates = union_by_name(
        df.toDF("finding", "label", "amount") for df in metric_dfs
    ).dropna()
    return candidates.groupBy("finding").agg(
        label_of_largest(F.col("label"), F.col("amount")).alias("label"),
        F.max("amount").alias("amount"),
    )
