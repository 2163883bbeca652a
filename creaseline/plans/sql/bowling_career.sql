-- uses: bowling_summary
SELECT
    bowler, seasons_played, matches AS season_match_appearances, legal_balls,
    (200 * legal_balls + 6) // 12 / 100 AS overs_bowled,
    runs_conceded, wickets,
    sign(runs_conceded) * ((1200 * abs(runs_conceded) + legal_balls) // nullif(2 * legal_balls, 0)) / 100
        AS economy_rate,
    dot_balls,
    (20000 * dot_balls + legal_balls) // nullif(2 * legal_balls, 0) / 100 AS dot_ball_percentage,
    wides, no_balls
FROM (
    SELECT bowler, count(*) AS seasons_played, sum(COLUMNS(* EXCLUDE (season, bowler)))::BIGINT
    FROM bowling_summary GROUP BY bowler
)
