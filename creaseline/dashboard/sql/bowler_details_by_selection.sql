-- uses: bowling_summary, season_selections
SELECT
    selection, bowler, matches, legal_balls, runs_conceded, wickets, dot_balls, wides, no_balls,
    6 * runs_conceded / nullif(legal_balls, 0) AS economy_rate,
    100 * dot_balls / nullif(legal_balls, 0) AS dot_ball_percentage,
    legal_balls >= if(selection = 'All', 1200, 120) AS qualified
FROM (
    SELECT selection, bowler, sum(COLUMNS(* EXCLUDE (selection, season, bowler)))::BIGINT
    FROM bowling_summary JOIN season_selections USING (season) GROUP BY selection, bowler
)
