-- uses: scored_balls
SELECT
    team,
    count(*) FILTER (role = 'side') AS matches_played,
    count(*) FILTER (role = 'winner') AS wins,
    count(*) FILTER (role = 'toss') AS toss_wins,
    matches_played - wins AS losses_or_no_result,
    100 * wins / nullif(matches_played, 0) AS win_percentage,
    sum(if(role = 'batting', amount, 0))::BIGINT AS total_runs,
    sum(if(role = 'bowling', amount, 0))::BIGINT AS bowler_wickets
FROM (
    SELECT unnest([team1, team2, winner, toss_winner]), unnest(['side', 'side', 'winner', 'toss']), 0 FROM raw_matches
    UNION ALL
    SELECT unnest([batting_team_raw, bowling_team_raw]), unnest(['batting', 'bowling']), unnest([total_runs, credited])
    FROM scored_balls
) mentions(team, role, amount)
WHERE team IS NOT NULL
GROUP BY team
