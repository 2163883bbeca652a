-- uses: clean_matches, clean_deliveries
SELECT
    match_id,
    if(count(team1_standard) = 0, ['no_match'], list_sort(list_distinct([
        if(count(match_date) = 0, 'bad_date', NULL),
        if(bool_or(least(batsman_runs, extra_runs) < 0 OR total_runs <> batsman_runs + extra_runs), 'bad_runs', NULL),
        if(count(ball) FILTER (
            team1_standard = team2_standard
            OR list_sort([batting_team_standard, bowling_team_standard]) <> list_sort([team1_standard, team2_standard])
        ) > 0, 'foreign_team', NULL),
        if(count(ball) = 0, 'no_deliveries', NULL),
        if(count(ball) > count(DISTINCT (inning, "over", ball)), 'repeated_ball', NULL)
    ]))) AS reasons,
    count(ball) AS delivery_rows
FROM clean_matches FULL JOIN clean_deliveries USING (match_id)
GROUP BY match_id HAVING len(reasons) > 0
