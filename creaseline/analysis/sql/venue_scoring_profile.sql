-- uses: clean_matches
SELECT
    venue_standard AS venue, count(*) AS matches, count(*) FILTER (result IN ('runs', 'wickets')) AS decided_matches,
    100 * count(*) FILTER (result = 'wickets') / nullif(decided_matches, 0) AS chase_win_percentage,
    count(score) AS scored_innings, avg(score) AS average_score, median(score::DOUBLE) AS median_score,
    max(score) AS highest_score
FROM clean_matches m
LEFT JOIN (SELECT match_id, sum(total_runs)::BIGINT AS score FROM raw_deliveries WHERE inning = 1 GROUP BY match_id) s
    ON s.match_id = m.match_id AND result IN ('runs', 'wickets')
GROUP BY venue
