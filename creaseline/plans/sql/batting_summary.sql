-- uses: scored_balls
SELECT
    season, batter,
    count(DISTINCT match_id) AS matches,
    sum(batsman_runs)::BIGINT AS runs,
    sum(faced)::BIGINT AS balls_faced,
    sum(four)::BIGINT AS fours,
    sum(six)::BIGINT AS sixes,
    sum(batsman_runs * (four + six))::BIGINT AS boundary_runs,
    sum(dot)::BIGINT AS dot_balls,
    coalesce(any_value(times_out), 0) AS dismissals,
    if(balls_faced > 0, 100 * runs / balls_faced, NULL) AS strike_rate,
    if(dismissals > 0, runs / dismissals, NULL) AS batting_average,
    if(runs > 0, 100 * boundary_runs / runs, NULL) AS boundary_percentage,
    if(balls_faced > 0, 100 * dot_balls / balls_faced, NULL) AS dot_ball_percentage
FROM scored_balls
LEFT JOIN (
    SELECT season, player_dismissed AS batter, count(*) AS times_out
    FROM scored_balls WHERE dismissal_kind IS DISTINCT FROM 'retired hurt' GROUP BY 1, 2
) USING (season, batter)
WHERE season IS NOT NULL AND batter IS NOT NULL
GROUP BY season, batter
