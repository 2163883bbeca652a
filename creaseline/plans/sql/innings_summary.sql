-- uses: scored_balls
SELECT
    match_id, season, inning, batting_team_standard AS batting_team, bowling_team_standard AS bowling_team,
    count(*) AS recorded_deliveries,
    sum(legal_ball)::BIGINT AS legal_balls,
    sum(1 - legal_ball)::BIGINT AS illegal_deliveries,
    sum(total_runs)::BIGINT AS total_runs,
    sum(batsman_runs)::BIGINT AS batsman_runs,
    sum(extra_runs)::BIGINT AS extra_runs,
    sum(is_wicket)::BIGINT AS wickets,
    sum(credited)::BIGINT AS bowler_wickets,
    sum(four)::BIGINT AS fours,
    sum(six)::BIGINT AS sixes,
    sum(dot)::BIGINT AS dot_balls,
    6 * sum(total_runs) / nullif(sum(legal_ball), 0) AS run_rate
FROM scored_balls
GROUP BY 1, 2, 3, 4, 5
