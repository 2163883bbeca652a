-- uses: current_events
SELECT
    match_id, inning::BIGINT AS inning, count(*) AS recorded_deliveries,
    count(*) FILTER (coalesce(extras_type, '') NOT IN ('wides', 'noballs')) AS legal_balls,
    sum(total_runs)::BIGINT AS total_runs, sum(extra_runs)::BIGINT AS extra_runs, sum(is_wicket)::BIGINT AS wickets,
    6 * sum(total_runs) / nullif(legal_balls, 0) AS run_rate, max(bowled_at) AS last_bowled_at
FROM current_events
WHERE NOT is_void
GROUP BY 1, 2
