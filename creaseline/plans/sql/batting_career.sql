-- uses: batting_summary
SELECT
    batter, seasons_played, matches AS season_match_appearances,
    runs, balls_faced, fours, sixes, boundary_runs, dot_balls, dismissals,
    sign(runs) * ((20000 * abs(runs) + balls_faced) // nullif(2 * balls_faced, 0)) / 100 AS strike_rate,
    sign(runs) * ((200 * abs(runs) + dismissals) // nullif(2 * dismissals, 0)) / 100 AS batting_average,
    sign(runs) * ((20000 * boundary_runs + abs(runs)) // nullif(2 * abs(runs), 0)) / 100 AS boundary_percentage,
    (20000 * dot_balls + balls_faced) // nullif(2 * balls_faced, 0) / 100 AS dot_ball_percentage
FROM (
    SELECT batter, count(*) AS seasons_played, sum(COLUMNS(* EXCLUDE (season, batter)))::BIGINT
    FROM batting_summary GROUP BY batter
)
