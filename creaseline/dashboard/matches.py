"""Queries for the overview and toss dashboards: KPIs, rankings and match totals."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.cricket import is_decided
from creaseline.functions.logic import null_as_false
from creaseline.functions.rates import ratio
from creaseline.operators.ranking import top_n_per_group, add_row_numbers
from creaseline.operators.reshape import explode_rows, alias_columns, union_by_name
from creaseline.plans.layers import Summaries
from creaseline.plans.selections import (
    ALL_SEASONS,
    explode_selections,
    available_selections,
    totals_by_selection,
)
from creaseline.plans.summaries import with_match_totals

CONTEXT_FILTERS = ["season", "team", "venue", "stage"]
UNKNOWN_STAGE = "Unknown"


def dashboard_kpis(tables: Summaries) -> DataFrame:
    """Return match, run and wicket totals per season selection, with overall season and team counts."""
    seasons = tables.match_seasons
    matches = explode_selections(with_match_totals(seasons, tables.innings_totals))
    kpis = (
        union_by_name([matches, available_selections(seasons)])
        .groupBy("selection")
        .agg(
            F.count("match_id").alias("total_matches"),
            F.sum("match_total_runs").alias("total_runs"),
            F.sum("match_wickets").alias("total_wickets"),
            F.sum("match_bowler_wickets").alias("bowler_wickets"),
        )
    )
    teams = tables.match_outcomes.select(
        F.explode(F.array("team1", "team2")).alias("team")
    )
    return kpis.withColumns(
        {
            "total_seasons": seasons.agg(F.count_distinct("season")).scalar(),
            "total_teams": teams.agg(F.count_distinct("team")).scalar(),
        }
    )


def dashboard_rankings(tables: Summaries, top_players: int = 10) -> DataFrame:
    """Rank teams by wins (including super overs) and list the top batters and bowlers per season selection."""
    decided_matches = explode_selections(
        tables.match_outcomes.filter("match_decided"), "season_label"
    )
    wins = (
        decided_matches.groupBy("selection", "winning_team")
        .count()
        .withColumn("sheet", F.lit("wins_by_team"))
    )
    batters = totals_by_selection(
        tables.batting_summary, "batter", ["runs"]
    ).withColumn("sheet", F.lit("top_batters"))
    bowlers = totals_by_selection(tables.bowling_summary, "bowler", ["wickets"])
    players = batters.union(bowlers.withColumn("sheet", F.lit("top_bowlers")))

    columns = ["selection", "name", "amount", "sheet"]
    group_cols = ["selection", "sheet"]
    order_cols = [F.desc("amount"), "name"]
    rankings = [
        add_row_numbers(wins.toDF(*columns), group_cols, order_cols),
        top_n_per_group(players.toDF(*columns), group_cols, order_cols, top_players),
    ]
    return union_by_name(rankings).select(*group_cols, "place", "name", "amount")


def match_context_totals(matches: DataFrame) -> DataFrame:
    """Aggregate match totals and results for every combination of the season, team, venue and stage filters.

    `matches` uses the match summary schema. The `filters` column lists the active filters; inactive ones show `All`.
    """
    # Count each match once per team, and once under a null team that represents no team filter.
    exploded_team = F.explode(F.array_distinct(F.array(F.lit(None), "team1", "team2")))
    team_matches = matches.withColumns(
        {
            "season": F.col("season_label"),
            "stage": F.coalesce("match_stage", F.lit(UNKNOWN_STAGE)),
            "team": exploded_team,
        }
    )
    other_filters = [name for name in CONTEXT_FILTERS if name != "team"]
    grouping_sets = [
        ["team", *subset]
        for size in range(len(other_filters) + 1)
        for subset in combinations(other_filters, size)
    ]

    result, decided = F.col("result"), is_decided()
    toss_winner_wins = F.count_if(decided & F.col("toss_winner_is_match_winner"))
    agg_exprs = {
        "matches": F.count("*"),
        "won_by_runs": F.count_if(result == "runs"),
        "won_by_wickets": F.count_if(result == "wickets"),
        "ties": F.count_if(result == "tie"),
        "no_results": F.count_if(result == "no result"),
        "total_runs": F.sum("match_total_runs"),
        "bowler_wickets": F.sum("match_bowler_wickets"),
        "toss_winner_win_percentage": ratio(toss_winner_wins, F.count_if(decided), 100),
    }
    active_filters = F.concat_ws(
        "+", *[F.when(F.isnotnull(name), name) for name in CONTEXT_FILTERS]
    )
    return (
        team_matches.groupingSets(grouping_sets, *CONTEXT_FILTERS)
        .agg(*alias_columns(agg_exprs))
        .select(
            F.when(active_filters == "", "none")
            .otherwise(active_filters)
            .alias("filters"),
            *[
                F.coalesce(name, F.lit(ALL_SEASONS)).alias(name)
                for name in CONTEXT_FILTERS
            ],
            *agg_exprs,
        )
    )


def toss_outcome_split(tables: Summaries) -> DataFrame:
    """Count decided matches by season selection, toss decision and whether the toss winner won the match."""
    decided_matches = tables.match_outcomes.filter(
        is_decided() & F.isnotnull("toss_decision")
    )
    toss_winner_won = null_as_false(F.col("toss_winner_is_match_winner"))
    decision_counts = (
        explode_selections(decided_matches, "season_label")
        .groupBy("selection", "toss_decision")
        .agg(
            F.count_if(toss_winner_won).alias("won"),
            F.count_if(~toss_winner_won).alias("lost"),
            F.count("*").alias("decision_matches"),
        )
    )
    outcomes = explode_rows(
        [
            {"outcome": "also won", "matches": F.col("won")},
            {"outcome": "did not win", "matches": F.col("lost")},
        ]
    )
    outcome_counts = decision_counts.select(
        "selection", "toss_decision", outcomes, "decision_matches"
    ).filter(F.col("matches") > 0)
    return outcome_counts.withColumn(
        "share_percent", ratio(F.col("matches"), F.col("decision_matches"), 100)
    )


def match_mix_by_selection(tables: Summaries) -> DataFrame:
    """Break down matches by result, toss decision and stage per season selection. Null is its own category."""
    matches = explode_selections(tables.match_outcomes, "season_label")
    chart_labels = explode_rows(
        {"chart": name, "label": F.col(name)}
        for name in ("result", "toss_decision", "match_stage")
    )
    unpivoted = matches.select("selection", chart_labels)
    label_counts = unpivoted.groupBy("selection", "chart", "label").agg(
        F.count("*").alias("matches")
    )
    selection_counts = matches.groupBy("selection").agg(
        F.count("*").alias("selected_matches")
    )
    share = ratio(F.col("matches"), F.col("selected_matches"), 100)
    return label_counts.join(selection_counts, "selection").select(
        *label_counts.columns, share.alias("share_percent")
    )
