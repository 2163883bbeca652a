-- uses: scored_balls
SELECT
    season, bowler,
    count(DISTINCT match_id) AS matches,
    sum(legal_ball)::BIGINT AS legal_balls,
    legal_balls / 6 AS overs_bowled,
    sum(charged)::BIGINT AS runs_conceded,
    sum(credited)::BIGINT AS wickets,
    6 * runs_conceded / nullif(legal_balls, 0) AS economy_rate,
    sum(dot)::BIGINT AS dot_balls,
    100 * dot_balls / nullif(legal_balls, 0) AS dot_ball_percentage,
    count(*) FILTER (extras_type = 'wides') AS wides,
    count(*) FILTER (extras_type = 'noballs') AS no_balls
FROM scored_balls
WHERE season IS NOT NULL AND bowler IS NOT NULL
GROUP BY season, bowler
