-- uses: clean_matches
SELECT rule_kind, source_label, result_label, count(cells.rule_kind) AS affected_values, affected_values > 0 AS observed
FROM (
    SELECT 'team', * FROM team_aliases UNION ALL SELECT 'venue', * FROM venue_aliases
    UNION ALL SELECT 'city', * FROM city_aliases UNION ALL SELECT 'city_fill', * FROM venue_cities
) rules(rule_kind, source_label, result_label)
LEFT JOIN (
    SELECT 'team', unnest([team1, team2, toss_winner, winner]) FROM raw_matches
    UNION ALL SELECT 'team', unnest([batting_team, bowling_team]) FROM raw_deliveries
    UNION ALL SELECT 'venue', venue FROM raw_matches
    UNION ALL SELECT 'city', city FROM raw_matches
    UNION ALL SELECT 'city_fill', venue_standard FROM clean_matches WHERE city_raw IS NULL
) cells(rule_kind, source_label) USING (rule_kind, source_label)
GROUP BY 1, 2, 3
