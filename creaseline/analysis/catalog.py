"""Registry of summary table analyses, selectable by name or topic."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from creaseline.analysis import batting, bowling, inventory, seasons, teams, toss
from creaseline.analysis.thresholds import DEFAULTS, Thresholds
from creaseline.plans.layers import Summaries


@dataclass(frozen=True)
class Analysis:
    """A query over the summary tables. If `tunable` is true, `plan` also takes the thresholds."""

    topic: str
    plan: Callable[..., DataFrame]
    tunable: bool = True

    def run(self, tables: Summaries, thresholds: Thresholds = DEFAULTS) -> DataFrame:
        """Run the analysis on the given summary tables."""
        return self.plan(tables, thresholds) if self.tunable else self.plan(tables)


# Analyses that run by default or when selected by topic.
STANDARD_ANALYSES = {
    "team_leaderboards": Analysis("team", teams.team_leaderboards),
    "team_season_standings": Analysis(
        "team", teams.team_season_standings, tunable=False
    ),
    "team_scoring_rates": Analysis("team", teams.team_scoring_rates),
    "strongest_team_profiles": Analysis("team", teams.strongest_team_profiles),
    "batting_leaderboards": Analysis("batting", batting.batting_leaderboards),
    "top_run_scorers_by_season": Analysis("batting", batting.top_run_scorers_by_season),
    "high_volume_fast_batters": Analysis("batting", batting.high_volume_fast_batters),
    "bowling_leaderboards": Analysis("bowling", bowling.bowling_leaderboards),
    "top_wicket_takers_by_season": Analysis(
        "bowling", bowling.top_wicket_takers_by_season
    ),
    "strongest_bowling_profiles": Analysis(
        "bowling", bowling.strongest_bowling_profiles
    ),
    "toss_win_rate": Analysis("toss", toss.toss_win_rate, tunable=False),
    "team_toss_leaderboards": Analysis("toss", toss.team_toss_leaderboards),
    "team_toss_win_rate_difference": Analysis(
        "toss", toss.team_toss_win_rate_difference
    ),
    "player_season_ranks": Analysis(
        "advanced", seasons.player_season_ranks, tunable=False
    ),
    "top_batter_each_season": Analysis(
        "advanced", seasons.top_batter_each_season, tunable=False
    ),
    "team_vs_season_average": Analysis(
        "advanced", seasons.team_vs_season_average, tunable=False
    ),
    "team_wins_year_over_year": Analysis(
        "advanced", seasons.team_wins_year_over_year, tunable=False
    ),
}

# Run only when selected by name. Most are individual rankings that also appear in a combined standard result.
OPTIONAL_ANALYSES = {
    "teams_by_total_wins": Analysis("team", teams.teams_by_total_wins),
    "qualified_teams_by_win_percentage": Analysis(
        "team", teams.qualified_teams_by_win_percentage
    ),
    "team_matches_played": Analysis("team", teams.team_matches_played),
    "team_season_performance": Analysis(
        "team", teams.team_season_performance, tunable=False
    ),
    "qualified_teams_by_scoring_rate": STANDARD_ANALYSES["team_scoring_rates"],
    "strongest_overall_team_profiles": STANDARD_ANALYSES["strongest_team_profiles"],
    "team_head_to_head": Analysis("team", teams.team_head_to_head, tunable=False),
    "top_15_run_scorers": Analysis("batting", batting.top_run_scorers),
    "qualified_strike_rate_leaders": Analysis(
        "batting", batting.qualified_strike_rate_leaders
    ),
    "most_fours": Analysis("batting", batting.most_fours),
    "most_sixes": Analysis("batting", batting.most_sixes),
    "qualified_batting_average_leaders": Analysis(
        "batting", batting.qualified_batting_average_leaders
    ),
    "high_volume_high_strike_rate_batters": STANDARD_ANALYSES[
        "high_volume_fast_batters"
    ],
    "top_15_wicket_takers": Analysis("bowling", bowling.top_wicket_takers),
    "qualified_economy_leaders": Analysis("bowling", bowling.qualified_economy_leaders),
    "high_wicket_good_economy_bowlers": Analysis(
        "bowling", bowling.high_wicket_good_economy_bowlers
    ),
    "most_legal_balls_bowled": Analysis("bowling", bowling.most_legal_balls_bowled),
    "strongest_overall_bowling_profiles": STANDARD_ANALYSES[
        "strongest_bowling_profiles"
    ],
    "overall_toss_winner_match_win_rate": Analysis(
        "toss", toss.overall_toss_winner_match_win_rate, tunable=False
    ),
    "qualified_team_toss_win_percentage": Analysis(
        "toss", toss.qualified_team_toss_win_percentage
    ),
    "qualified_team_toss_to_match_win_percentage": Analysis(
        "toss", toss.qualified_team_toss_to_match_win_percentage
    ),
    "toss_relationship_by_season": Analysis(
        "toss", toss.toss_relationship_by_season, tunable=False
    ),
    "team_rank_within_season": Analysis(
        "advanced", seasons.team_rank_within_season, tunable=False
    ),
    "batter_rank_within_season": Analysis(
        "advanced", seasons.batter_rank_within_season, tunable=False
    ),
    "bowler_rank_within_season": Analysis(
        "advanced", seasons.bowler_rank_within_season, tunable=False
    ),
    "table_row_counts": Analysis(
        "inventory", inventory.table_row_counts, tunable=False
    ),
    "reconciliation_totals": Analysis(
        "inventory", inventory.reconciliation_totals, tunable=False
    ),
}

ANALYSES = STANDARD_ANALYSES | OPTIONAL_ANALYSES

# The 30 named queries that must run successfully before a database is published.
NAMED_QUERY_ANALYSES = {
    name: analysis
    for name, analysis in OPTIONAL_ANALYSES.items()
    if analysis.topic != "inventory" and name != "team_head_to_head"
} | {
    name: STANDARD_ANALYSES[name]
    for name in (
        "top_run_scorers_by_season",
        "top_wicket_takers_by_season",
        "team_toss_win_rate_difference",
        "top_batter_each_season",
        "team_vs_season_average",
        "team_wins_year_over_year",
    )
}
TOPICS = list(dict.fromkeys(analysis.topic for analysis in STANDARD_ANALYSES.values()))


def select_analyses(
    names: Sequence[str] = (), topics: Sequence[str] = ()
) -> dict[str, Analysis]:
    """Return the named analyses plus the standard analyses for `topics`. Defaults to all standard analyses."""
    unknown = [name for name in names if name not in ANALYSES] + [
        topic for topic in topics if topic not in TOPICS
    ]
    if unknown:
        raise ValueError(f"No such analysis or topic: {', '.join(unknown)}")
    if not names and not topics:
        return dict(STANDARD_ANALYSES)
    by_topic = {
        name: analysis
        for name, analysis in STANDARD_ANALYSES.items()
        if analysis.topic in topics
    }
    return by_topic | {name: ANALYSES[name] for name in names}
