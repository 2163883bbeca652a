SELECT
    id, season, date, team1, team2, winner, result,
    count(DISTINCT inning) AS super_over_innings, coalesce(sum(total_runs), 0)::BIGINT AS super_over_runs
FROM raw_matches LEFT JOIN raw_deliveries ON id = match_id AND inning > 2
WHERE super_over = 'Y'
GROUP BY ALL
