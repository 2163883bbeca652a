-- uses: team_season_summary, innings_summary
SELECT
    ['season_team', 'season', 'team', 'overall'][level + 1] AS scope,
    coalesce(g.season, 'All') AS season, coalesce(g.team, 'All') AS team,
    matches_played, wins, total_runs_scored AS runs_scored, total_wickets_taken AS wickets_taken,
    100 * wins / nullif(decided_matches, 0) AS win_percentage,
    100 * toss_wins / matches_played AS toss_win_percentage,
    100 * toss_match_wins / nullif(toss_decided_matches, 0) AS toss_to_match_win_percentage,
    runs_scored / matches_played AS runs_per_match, wickets_taken / matches_played AS wickets_per_match,
    (
        SELECT 6 * sum(total_runs) / nullif(sum(legal_balls), 0) FROM innings_summary i
        WHERE (g.season IS NULL OR i.season = g.season) AND (g.team IS NULL OR g.team IN (batting_team, bowling_team))
    ) AS run_rate
FROM (
    SELECT season, team, grouping(season, team) AS level, sum(COLUMNS(* EXCLUDE (season, team)))::BIGINT
    FROM team_season_summary GROUP BY CUBE (season, team) HAVING count(*) > 0
) g
