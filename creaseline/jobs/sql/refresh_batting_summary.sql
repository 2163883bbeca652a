-- uses: clean_matches, corrected_deliveries
WITH balls AS (
    SELECT d.*, season_standard AS season FROM corrected_deliveries d JOIN clean_matches USING (match_id)
), outs AS (
    SELECT season, player_dismissed AS batter, count(*) AS times_out
    FROM balls WHERE dismissal_kind IS DISTINCT FROM 'retired hurt' GROUP BY 1, 2
)
SELECT
    season, batter, count(DISTINCT match_id) AS matches, sum(batsman_runs)::BIGINT AS runs,
    count(*) FILTER (extras_type IS DISTINCT FROM 'wides') AS balls_faced,
    count(*) FILTER (batsman_runs = 4) AS fours, count(*) FILTER (batsman_runs = 6) AS sixes,
    coalesce(any_value(times_out), 0) AS dismissals,
    100 * runs / nullif(balls_faced, 0) AS strike_rate, runs / nullif(dismissals, 0) AS batting_average,
    season IN (SELECT season_standard FROM clean_matches SEMI JOIN delivery_feed USING (match_id)) AS refreshed
FROM balls LEFT JOIN outs USING (season, batter)
WHERE batter IS NOT NULL
GROUP BY season, batter
