-- uses: match_summary, batting_career, bowling_career
SELECT
    match_id, season_label, match_date, venue, player_of_match, match_decided::INT AS match_decided,
    toss_winner_is_match_winner::INT AS toss_winner_is_match_winner,
    nullif(count(player_of_match) OVER (PARTITION BY player_of_match), 0) AS career_awards,
    (SELECT runs FROM batting_career WHERE batter = player_of_match) AS career_runs,
    (SELECT wickets FROM bowling_career WHERE bowler = player_of_match) AS career_wickets
FROM match_summary
