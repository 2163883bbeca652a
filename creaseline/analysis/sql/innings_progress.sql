-- uses: clean_deliveries
SELECT
    match_id, inning, "over", over_runs, over_wickets,
    (sum(over_runs) OVER so_far)::BIGINT AS runs_so_far,
    (sum(over_wickets) OVER so_far)::BIGINT AS wickets_so_far,
    (sum(legal) OVER so_far)::BIGINT AS legal_balls_so_far,
    6 * runs_so_far / nullif(legal_balls_so_far, 0) AS run_rate,
    if(inning = 2, target_runs - runs_so_far, NULL) AS runs_needed
FROM (
    SELECT
        match_id, inning, "over",
        sum(total_runs)::BIGINT AS over_runs, sum(is_wicket)::BIGINT AS over_wickets, sum(legal_ball) AS legal
    FROM clean_deliveries GROUP BY ALL
)
LEFT JOIN raw_matches ON id = match_id
WINDOW so_far AS (PARTITION BY match_id, inning ORDER BY "over")
