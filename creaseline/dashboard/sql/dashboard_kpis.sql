-- uses: match_summary, season_selections, team_appearances
SELECT
    selection, count(match_id) AS total_matches, sum(match_total_runs)::BIGINT AS total_runs,
    sum(match_wickets)::BIGINT AS total_wickets, sum(match_bowler_wickets)::BIGINT AS bowler_wickets,
    (SELECT count(DISTINCT season) FROM team_appearances) AS total_seasons,
    (SELECT count(DISTINCT team) FROM team_appearances) AS total_teams
FROM (FROM season_selections UNION ALL SELECT NULL, 'All')
LEFT JOIN match_summary ON season = season_label
GROUP BY selection
