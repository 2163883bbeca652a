-- uses: clean_matches, clean_deliveries
SELECT check_name, issue_count, if(issue_count = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT
        (SELECT count(*) - count(DISTINCT m) FROM raw_matches m) AS repeated_match_rows,
        (SELECT count(*) - count(DISTINCT r) FROM raw_deliveries r) AS repeated_delivery_rows,
        (SELECT count(*) - count(DISTINCT id) FROM raw_matches) AS repeated_match_ids,
        count(*) - count(DISTINCT (match_id, inning, "over", ball)) AS repeated_ball_keys,
        count(DISTINCT match_id) FILTER (team1_standard IS NULL) AS orphan_match_ids,
        count(*) FILTER (team1_standard IS NULL) AS orphan_delivery_rows,
        (SELECT count(*) FROM raw_matches ANTI JOIN raw_deliveries r ON id = r.match_id) AS matches_without_deliveries,
        count(*) FILTER ((batting_team_standard IN (team1_standard, team2_standard)) IS NOT TRUE)
            AS foreign_batting_team,
        count(*) FILTER ((bowling_team_standard IN (team1_standard, team2_standard)) IS NOT TRUE)
            AS foreign_bowling_team,
        (
            SELECT count(*) FROM clean_matches
            JOIN (
                SELECT match_id, list(DISTINCT batting_team_standard) || list(DISTINCT bowling_team_standard) AS teams
                FROM clean_deliveries GROUP BY match_id
            ) USING (match_id)
            WHERE list_sort(list_distinct(teams)) <> list_sort(list_distinct([team1_standard, team2_standard]))
        ) AS team_set_mismatches
    FROM clean_deliveries LEFT JOIN clean_matches USING (match_id)
) UNPIVOT (issue_count FOR check_name IN (COLUMNS(*)))
