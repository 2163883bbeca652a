-- uses: batter_details_by_selection, bowler_details_by_selection
SELECT * REPLACE (coalesce(total_runs, 0) AS total_runs, coalesce(total_wickets, 0) AS total_wickets)
FROM (SELECT selection FROM season_selections UNION SELECT 'All')
LEFT JOIN (
    SELECT
        selection, sum(runs)::BIGINT AS total_runs, 100 * sum(runs) / nullif(sum(balls_faced), 0) AS strike_rate,
        first(batter ORDER BY runs DESC, batter) AS top_run_scorer,
        first(batter ORDER BY sixes DESC, batter) AS most_sixes
    FROM batter_details_by_selection GROUP BY selection
) USING (selection)
LEFT JOIN (
    SELECT
        selection, sum(wickets)::BIGINT AS total_wickets,
        6 * sum(runs_conceded) / nullif(sum(legal_balls), 0) AS economy_rate,
        first(bowler ORDER BY wickets DESC, bowler) AS top_wicket_taker,
        first(bowler ORDER BY legal_balls DESC, bowler) AS most_legal_balls
    FROM bowler_details_by_selection GROUP BY selection
) USING (selection)
