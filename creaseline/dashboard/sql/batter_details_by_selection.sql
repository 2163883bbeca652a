-- uses: batting_summary, season_selections
SELECT
    selection, batter, matches, runs, balls_faced, fours, sixes, boundary_runs, dot_balls, dismissals,
    100 * runs / nullif(balls_faced, 0) AS strike_rate, runs / nullif(dismissals, 0) AS batting_average,
    100 * boundary_runs / nullif(runs, 0) AS boundary_percentage,
    100 * dot_balls / nullif(balls_faced, 0) AS dot_ball_percentage,
    balls_faced >= if(selection = 'All', 1000, 100) AS qualified
FROM (
    SELECT selection, batter, sum(COLUMNS(* EXCLUDE (selection, season, batter)))::BIGINT
    FROM batting_summary JOIN season_selections USING (season) GROUP BY selection, batter
)
