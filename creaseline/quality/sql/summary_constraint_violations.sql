-- uses: match_summary, innings_summary, team_season_summary, batting_summary, bowling_summary
FROM (
    SELECT
        'match_summary' AS table_name,
        count(*) FILTER (least(match_total_runs, match_batsman_runs, match_extra_runs, match_wickets) < 0) AS ranges,
        count(*) FILTER (
            toss_decision NOT IN ('bat', 'field') OR super_over NOT IN ('Y', 'N')
            OR result NOT IN ('runs', 'wickets', 'tie', 'no result')
        ) AS labels,
        count(*) FILTER (toss_winner <> team1 AND toss_winner <> team2) AS toss_winner_plays,
        count(*) FILTER (team1 = team2) AS teams_differ,
        count(*) FILTER (match_recorded_deliveries - match_legal_balls <> match_illegal_deliveries)
            AS deliveries_add_up,
        count(*) FILTER (match_total_runs - match_batsman_runs <> match_extra_runs) AS runs_add_up
    FROM match_summary
    UNION ALL BY NAME
    SELECT
        'innings_summary' AS table_name,
        count(*) FILTER (least(inning - 1, total_runs, batsman_runs, extra_runs, wickets) < 0) AS ranges,
        count(*) FILTER (batting_team = bowling_team) AS teams_differ,
        count(*) FILTER (recorded_deliveries - legal_balls <> illegal_deliveries) AS deliveries_add_up,
        count(*) FILTER (total_runs - batsman_runs <> extra_runs) AS runs_add_up,
        count(*) FILTER (match_id NOT IN (SELECT id FROM raw_matches)) AS match_exists
    FROM innings_summary
    UNION ALL BY NAME
    SELECT
        'team_season_summary' AS table_name,
        count(*) FILTER (least(total_runs_scored, total_runs_conceded) < 0) AS ranges,
        count(*) FILTER (decided_matches <> wins + losses OR matches_played <> decided_matches + ties + no_results)
            AS outcomes_add_up
    FROM team_season_summary
    UNION ALL BY NAME
    SELECT
        'batting_summary' AS table_name,
        count(*) FILTER (runs < 0 OR dot_ball_percentage > 100) AS ranges,
        count(*) FILTER (boundary_runs <> 4 * fours + 6 * sixes) AS boundaries_add_up
    FROM batting_summary
    UNION ALL BY NAME
    SELECT 'bowling_summary' AS table_name, count(*) FILTER (runs_conceded < 0 OR dot_ball_percentage > 100) AS ranges
    FROM bowling_summary
) UNPIVOT (violating_rows FOR constraint_name IN (COLUMNS(* EXCLUDE (table_name))))
