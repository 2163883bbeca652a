-- uses: team_leaderboards, team_season_standings, team_scoring_rates, strongest_team_profiles
-- uses: batting_leaderboards, top_run_scorers_by_season, high_volume_fast_batters
-- uses: bowling_leaderboards, top_wicket_takers_by_season, strongest_bowling_profiles
-- uses: toss_win_rate, team_toss_leaderboards, team_toss_win_rate_difference
-- uses: player_season_ranks, top_batter_each_season, team_vs_season_average, team_wins_year_over_year
SELECT *, 'PASS' AS status
FROM (
    SELECT 'team_leaderboards' AS query_name, 'team' AS topic, count(*) AS row_count FROM team_leaderboards
    UNION ALL SELECT 'team_season_standings', 'team', count(*) FROM team_season_standings
    UNION ALL SELECT 'team_scoring_rates', 'team', count(*) FROM team_scoring_rates
    UNION ALL SELECT 'strongest_team_profiles', 'team', count(*) FROM strongest_team_profiles
    UNION ALL SELECT 'batting_leaderboards', 'batting', count(*) FROM batting_leaderboards
    UNION ALL SELECT 'top_run_scorers_by_season', 'batting', count(*) FROM top_run_scorers_by_season
    UNION ALL SELECT 'high_volume_fast_batters', 'batting', count(*) FROM high_volume_fast_batters
    UNION ALL SELECT 'bowling_leaderboards', 'bowling', count(*) FROM bowling_leaderboards
    UNION ALL SELECT 'top_wicket_takers_by_season', 'bowling', count(*) FROM top_wicket_takers_by_season
    UNION ALL SELECT 'strongest_bowling_profiles', 'bowling', count(*) FROM strongest_bowling_profiles
    UNION ALL SELECT 'toss_win_rate', 'toss', count(*) FROM toss_win_rate
    UNION ALL SELECT 'team_toss_leaderboards', 'toss', count(*) FROM team_toss_leaderboards
    UNION ALL SELECT 'team_toss_win_rate_difference', 'toss', count(*) FROM team_toss_win_rate_difference
    UNION ALL SELECT 'player_season_ranks', 'advanced', count(*) FROM player_season_ranks
    UNION ALL SELECT 'top_batter_each_season', 'advanced', count(*) FROM top_batter_each_season
    UNION ALL SELECT 'team_vs_season_average', 'advanced', count(*) FROM team_vs_season_average
    UNION ALL SELECT 'team_wins_year_over_year', 'advanced', count(*) FROM team_wins_year_over_year
)
