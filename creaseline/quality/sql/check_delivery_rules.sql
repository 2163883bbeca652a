-- uses: clean_deliveries
SELECT
    check_name, issue_count,
    CASE WHEN issue_count = 0 THEN 'PASS' WHEN check_name = 'run_out_without_fielder' THEN 'WARN' ELSE 'FAIL' END
        AS status
FROM (
    SELECT
        count(*) FILTER (batsman_runs < 0) + count(*) FILTER (extra_runs < 0) + count(*) FILTER (total_runs < 0)
            AS negative_runs,
        count(*) FILTER (total_runs <> batsman_runs + extra_runs) AS run_arithmetic,
        count(*) FILTER (is_wicket NOT IN (0, 1)) AS wicket_flag,
        count(*) FILTER (is_wicket = 1 AND player_dismissed IS NULL) AS wicket_without_player,
        count(*) FILTER (is_wicket = 1 AND dismissal_kind IS NULL) AS wicket_without_kind,
        count(player_dismissed) FILTER (is_wicket <> 1) AS player_without_wicket,
        count(coalesce(player_dismissed, dismissal_kind)) FILTER (is_wicket = 0) AS details_without_wicket,
        count(*) FILTER (dismissal_kind IN ('caught', 'stumped') AND fielder IS NULL) AS fielder_missing,
        count(fielder) FILTER (coalesce(dismissal_kind, '') NOT IN ('caught', 'run out', 'stumped'))
            AS fielder_misplaced,
        count(*) FILTER (dismissal_kind = 'run out' AND fielder IS NULL) AS run_out_without_fielder,
        count(*) FILTER (batting_team_standard = bowling_team_standard) AS same_teams
    FROM clean_deliveries
) UNPIVOT (issue_count FOR check_name IN (COLUMNS(*)))
