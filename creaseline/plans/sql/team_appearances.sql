-- uses: clean_matches
SELECT
    match_id, season_standard AS season, result, winner_standard AS winner, toss_winner_standard AS toss_winner,
    if(side = 1, team1_standard, team2_standard) AS team,
    if(side = 1, team2_standard, team1_standard) AS opponent,
    result IN ('runs', 'wickets') AS decided
FROM (SELECT *, unnest([1, 2]) AS side FROM clean_matches)
