-- uses: scored_balls
SELECT
    match_id, season_standard AS season_label, match_date, city_standard AS city, venue_standard AS venue,
    team1_standard AS team1, team2_standard AS team2, toss_winner_standard AS toss_winner, toss_decision,
    winner_standard AS winning_team, result, result_margin, player_of_match, match_type, super_over, method,
    winning_team IS NOT NULL AS match_decided,
    if(match_decided, coalesce(toss_winner = winning_team, false), NULL) AS toss_winner_is_match_winner,
    if(result IN ('runs', 'wickets'), CASE winning_team WHEN team1 THEN team2 WHEN team2 THEN team1 END, NULL)
        AS losing_team,
    if(result IN ('runs', 'wickets'), result, NULL) AS win_margin_type,
    CASE
        WHEN match_type IN ('League', 'Final') THEN match_type
        WHEN match_type IN (
            'Qualifier 1', 'Qualifier 2', 'Eliminator', 'Semi Final', 'Elimination Final', '3rd Place Play-Off'
        ) THEN 'Playoffs'
    END AS match_stage,
    play.* EXCLUDE (match_id)
FROM clean_matches
LEFT JOIN (
    SELECT
        match_id,
        count(DISTINCT inning) AS innings_count,
        count(*) AS match_recorded_deliveries,
        sum(legal_ball)::BIGINT AS match_legal_balls,
        sum(1 - legal_ball)::BIGINT AS match_illegal_deliveries,
        sum(total_runs)::BIGINT AS match_total_runs,
        sum(batsman_runs)::BIGINT AS match_batsman_runs,
        sum(extra_runs)::BIGINT AS match_extra_runs,
        sum(is_wicket)::BIGINT AS match_wickets,
        sum(credited)::BIGINT AS match_bowler_wickets,
        sum(four)::BIGINT AS match_fours,
        sum(six)::BIGINT AS match_sixes,
        sum(dot)::BIGINT AS match_dot_balls
    FROM scored_balls
    GROUP BY match_id
) play USING (match_id)
