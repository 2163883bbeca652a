-- uses: clean_deliveries
SELECT
    batting_team_standard AS team, sum(total_runs)::BIGINT AS runs, sum(legal_ball)::BIGINT AS legal_balls,
    sign(runs) * ((1200 * abs(runs) + legal_balls) // nullif(2 * legal_balls, 0)) / 100 AS scoring_rate
FROM clean_deliveries
GROUP BY team
