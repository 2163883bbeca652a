-- uses: scored_balls
SELECT
    batter, bowler, count(DISTINCT match_id) AS matches, sum(faced)::BIGINT AS balls_faced,
    sum(batsman_runs)::BIGINT AS runs, sum(four + six)::BIGINT AS boundaries, sum(dot)::BIGINT AS dot_balls,
    count(*) FILTER (credited = 1 AND player_dismissed = batter) AS wickets,
    100 * runs / nullif(balls_faced, 0) AS strike_rate
FROM scored_balls
WHERE batter IS NOT NULL AND bowler IS NOT NULL
GROUP BY batter, bowler
