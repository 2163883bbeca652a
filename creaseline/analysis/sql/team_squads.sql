-- uses: scored_balls
SELECT
    season, team, player, count(DISTINCT match_id) AS matches,
    sum(bats * batsman_runs)::BIGINT AS runs, sum(bats * faced)::BIGINT AS balls_faced,
    sum((1 - bats) * legal_ball)::BIGINT AS legal_balls, sum((1 - bats) * charged)::BIGINT AS runs_conceded,
    sum((1 - bats) * credited)::BIGINT AS wickets,
    count(DISTINCT match_id) FILTER (team NOT IN (team1_standard, team2_standard)) AS foreign_matches
FROM (
    SELECT *, batting_team_standard AS team, batter AS player, 1 AS bats FROM scored_balls
    UNION ALL
    SELECT *, bowling_team_standard, bowler, 0 FROM scored_balls
)
JOIN clean_matches USING (match_id)
WHERE player IS NOT NULL
GROUP BY season, team, player
