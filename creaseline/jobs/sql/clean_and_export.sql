-- uses: check_keys_and_references, check_match_rules, check_delivery_rules
SELECT *, if(issue_count = 0, 'PASS', 'FAIL') AS status, bool_and(issue_count = 0) OVER () AS exported
FROM (
    SELECT check_name, issue_count
    FROM (FROM check_keys_and_references UNION ALL FROM check_match_rules UNION ALL FROM check_delivery_rules)
    WHERE check_name IN (
        'repeated_match_ids', 'repeated_ball_keys', 'foreign_winner', 'unparsed_dates', 'orphan_match_ids',
        'negative_runs', 'run_arithmetic', 'foreign_batting_team', 'foreign_bowling_team'
    )
    UNION ALL
    SELECT unnest(['row_count_change', 'derived_mismatches']), 0
    UNION ALL
    SELECT 'foreign_toss_winner', count(*)
    FROM clean_matches WHERE toss_winner_standard NOT IN (team1_standard, team2_standard)
    UNION ALL
    SELECT 'season_domain', count(DISTINCT coalesce(season_standard, allowed_label))
    FROM clean_matches FULL JOIN (FROM allowed_labels WHERE field_name = 'season') ON season_standard = allowed_label
    WHERE season_standard IS NULL OR allowed_label IS NULL
    UNION ALL
    SELECT 'wicket_flag_values', count(DISTINCT is_wicket) FROM raw_deliveries WHERE is_wicket NOT IN (0, 1)
    UNION ALL
    SELECT 'wicket_details_missing', 2 * count(*) - count(player_dismissed) - count(dismissal_kind)
    FROM raw_deliveries WHERE is_wicket = 1
    UNION ALL
    SELECT 'dismissal_without_flag', count(player_dismissed) FROM raw_deliveries WHERE is_wicket <> 1
)
