"""Team dashboard datasets: weighted rates by season and team filter, and ranking charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.analysis.thresholds import DEFAULTS, Thresholds
from creaseline.functions import cricket
from creaseline.functions.rates import Rate
from creaseline.operators.ranking import add_row_numbers, rank_rows
from creaseline.operators.reshape import explode_rows
from creaseline.plans.careers import TEAM_RESULT_TOTALS, TEAM_TOSS_TOTALS
from creaseline.plans.layers import Summaries
from creaseline.plans.selections import ALL_SEASONS, totals_by_selection

WEIGHTED_RATES = {
    "win_percentage": cricket.WIN_PERCENTAGE,
    "toss_win_percentage": cricket.TOSS_WIN_PERCENTAGE,
    "toss_to_match_win_percentage": cricket.TEAM_RATES["toss_to_match_win_percentage"],
    "runs_per_match": Rate("total_runs_scored", "matches_played"),
    "wickets_per_match": Rate("total_wickets_taken", "matches_played"),
}


def _expand_filter_combinations(df: DataFrame, *team_columns: str) -> DataFrame:
    """Explode each row into one row per matching season and team filter pair (`choice`). Null means unfiltered."""
    unfiltered = F.lit(None)
    return (
        df.withColumn(
            "season", F.explode(F.array_distinct(F.array(unfiltered, "season")))
        )
        .withColumn(
            "team", F.explode(F.array_distinct(F.array(unfiltered, *team_columns)))
        )
        .withColumn("choice", F.struct("season", "team"))
    )


def team_rates_by_selection(tables: Summaries) -> DataFrame:
    """Aggregate team totals and rates by season, by team, by season and team, and overall.

    `run_rate` includes both teams' innings. Without a season filter, it also includes innings with no match record.
    """
    tables = tables.with_shared_innings()
    team_stats = (
        _expand_filter_combinations(tables.team_season_summary, "team")
        .groupBy("choice")
        .agg(
            F.sum("matches_played").alias("matches_played"),
            F.sum("wins").alias("wins"),
            F.sum("total_runs_scored").alias("runs_scored"),
            F.sum("total_wickets_taken").alias("wickets_taken"),
            *[rate.weighted().alias(name) for name, rate in WEIGHTED_RATES.items()],
        )
    )
    innings = _expand_filter_combinations(
        tables.innings_summary, "batting_team", "bowling_team"
    )
    run_rates = innings.groupBy("choice").agg(
        cricket.RUN_RATE.weighted().alias("run_rate")
    )

    season = F.col("choice.season")
    team = F.col("choice.team")
    active_filters = F.concat_ws(
        "_", F.when(season.isNotNull(), "season"), F.when(team.isNotNull(), "team")
    )
    return team_stats.join(run_rates, "choice", "left").select(
        F.when(active_filters == "", "overall")
        .otherwise(active_filters)
        .alias("scope"),
        F.coalesce(season, F.lit(ALL_SEASONS)).alias("season"),
        F.coalesce(team, F.lit(ALL_SEASONS)).alias("team"),
        *team_stats.drop("choice").columns,
        "run_rate",
    )


def team_metric_ranking(tables: Summaries) -> DataFrame:
    """Rank all teams by each of the four user-selectable metrics per season selection."""
    metrics = {
        "Wins": F.col("wins"),
        "Win %": cricket.WIN_PERCENTAGE.exact(),
        "Runs Scored": F.col("total_runs_scored"),
        "Wickets Taken": F.col("total_wickets_taken"),
    }
    total_columns = [
        "wins",
        "decided_matches",
        "total_runs_scored",
        "total_wickets_taken",
    ]
    metric_rows = explode_rows(
        {"metric": name, "metric_value": value.cast("double")}
        for name, value in metrics.items()
    )
    team_metrics = totals_by_selection(
        tables.team_season_summary, "team", total_columns
    ).select("selection", "team", metric_rows)
    ranked = rank_rows(
        team_metrics, ["selection", "metric"], ["metric_value"], "metric_rank"
    )
    return ranked.select("selection", "metric", "team", "metric_value", "metric_rank")


def team_charts_by_selection(
    tables: Summaries, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return ranked bar chart data for team percentages per season selection.

    The minimum sample sizes are career thresholds, so they apply only to the all-seasons selection.
    """
    min_sample_sizes = {
        "win_percentage": limits.min_decided_matches,
        "toss_win_percentage": limits.min_toss_matches,
        "toss_to_match_win_percentage": limits.min_decided_toss_wins,
    }
    chart_rows = explode_rows(
        {
            "chart": name,
            "attempts": F.col(WEIGHTED_RATES[name].denominator),
            "successes": F.col(WEIGHTED_RATES[name].numerator),
            "percentage": WEIGHTED_RATES[name].exact(),
            "minimum": F.when(F.col("selection") == ALL_SEASONS, minimum).otherwise(1),
        }
        for name, minimum in min_sample_sizes.items()
    )
    team_totals = totals_by_selection(
        tables.team_results, "team", TEAM_RESULT_TOTALS + TEAM_TOSS_TOTALS
    )
    qualified_teams = team_totals.select("selection", "team", chart_rows).filter(
        F.col("attempts") >= F.col("minimum")
    )
    ranked = add_row_numbers(
        qualified_teams,
        ["selection", "chart"],
        [F.desc("percentage"), F.desc("successes"), "team"],
    )
    return ranked.select(
        "selection", "chart", "place", "team", "attempts", "successes", "percentage"
    )
