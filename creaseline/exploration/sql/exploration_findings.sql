-- uses: raw_team_records
SELECT DISTINCT ON (finding) finding, label, amount::DOUBLE AS amount
FROM (
    SELECT 'busiest_season', season, count(*) FROM raw_matches GROUP BY 2
    UNION ALL SELECT 'busiest_venue', venue, count(*) FROM raw_matches GROUP BY 2
    UNION ALL SELECT 'most_wins', winner, count(*) FROM raw_matches GROUP BY 2
    UNION ALL SELECT 'most_awards', player_of_match, count(*) FROM raw_matches GROUP BY 2
    UNION ALL SELECT 'best_win_percentage', team, win_percentage FROM raw_team_records WHERE matches_played > 0
    UNION ALL SELECT 'most_runs', batter, sum(batsman_runs) FROM raw_deliveries GROUP BY 2
    UNION ALL SELECT 'most_wickets', bowler, count(*) FROM scored_balls WHERE credited = 1 GROUP BY 2
) candidates(finding, label, amount)
WHERE label IS NOT NULL
ORDER BY finding, amount DESC, label
