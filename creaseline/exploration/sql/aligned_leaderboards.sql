-- uses: scored_balls
SELECT *
FROM (
    SELECT
        batter AS player, sum(batsman_runs)::BIGINT AS batter_runs,
        sum(four)::BIGINT AS fours, sum(six)::BIGINT AS sixes
    FROM scored_balls WHERE batter IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 15
)
FULL JOIN (
    SELECT bowler AS player, count(*) AS bowler_wickets
    FROM scored_balls WHERE bowler IS NOT NULL AND credited = 1 GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 15
) USING (player)
FULL JOIN (
    SELECT player_of_match AS player, count(*) AS awards
    FROM raw_matches WHERE player_of_match IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 15
) USING (player)
