-- uses: clean_matches
SELECT check_name, issue_count, if(issue_count = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT
        count(*) FILTER (team1_standard = team2_standard) AS same_teams,
        count(*) FILTER ((toss_winner_standard IN (team1_standard, team2_standard)) IS NOT TRUE) AS foreign_toss_winner,
        count(*) FILTER (winner_standard NOT IN (team1_standard, team2_standard)) AS foreign_winner,
        count(*) FILTER (winner_standard IS NULL AND result <> 'no result') AS winner_missing,
        count(winner_standard) FILTER (result = 'no result') AS winner_on_no_result,
        count(*) FILTER (result_margin IS NULL AND result IN ('runs', 'wickets'))
            + count(result_margin) FILTER (result IN ('tie', 'no result')) AS margin_misplaced,
        count(*) FILTER ((result = 'tie') <> coalesce(super_over = 'Y', false)) AS tie_super_over,
        count(*) - count(match_date) AS unparsed_dates,
        count(*) FILTER (season_raw <> season_standard) AS padded_seasons,
        count(match_date) FILTER (NOT CASE
            WHEN season_standard SIMILAR TO '[0-9]{4}' THEN match_year = season_start_year
            WHEN season_standard SIMILAR TO '[0-9]{4}/[0-9]{2}' THEN match_year = season_start_year
                OR match_year - season_start_year BETWEEN 0 AND 99 AND date_raw[3:4] = season_standard[6:7]
            ELSE false
        END) AS season_date_mismatch
    FROM clean_matches
) UNPIVOT (issue_count FOR check_name IN (COLUMNS(*)))
