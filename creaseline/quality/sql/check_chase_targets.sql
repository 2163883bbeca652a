-- uses: clean_matches
SELECT
    match_id, season_standard AS season, target_runs, sum(total_runs)::BIGINT AS first_innings_runs,
    target_runs - first_innings_runs - 1 AS difference, difference = 0 AS agrees
FROM clean_matches JOIN raw_deliveries USING (match_id)
WHERE inning = 1 AND target_runs IS NOT NULL AND method IS NULL
GROUP BY match_id, season, target_runs
