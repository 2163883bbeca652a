"""Leaderboard lengths and minimum sample sizes. The minimums keep small-sample outliers out of rate-based rankings."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Configurable limits and qualification thresholds for the analyses."""

    leaderboard_length: int = 15
    profile_length: int = 20
    season_ranks: int = 3

    min_decided_matches: int = 50
    min_team_legal_balls: int = 3000

    min_toss_matches: int = 50
    min_decided_toss_wins: int = 25
    min_matches_per_toss_outcome: int = 20

    min_balls_faced: int = 1000
    min_season_balls_faced: int = 100
    min_dismissals: int = 50
    min_career_runs: int = 2000

    min_legal_balls: int = 1200
    min_season_legal_balls: int = 120
    min_career_wickets: int = 100


DEFAULTS = Thresholds()
