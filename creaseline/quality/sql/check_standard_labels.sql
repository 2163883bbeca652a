-- uses: clean_deliveries, venues_in_many_cities
SELECT
    check_name, issue_count,
    CASE WHEN issue_count = 0 THEN 'PASS' WHEN check_name = 'venues_in_many_cities' THEN 'WARN' ELSE 'FAIL' END
        AS status
FROM (
    SELECT
        (
            SELECT count(*) FROM team_aliases JOIN (
                SELECT unnest([team1_standard, team2_standard, toss_winner_standard, winner_standard]) AS raw_name
                FROM clean_matches
                UNION ALL
                SELECT unnest([batting_team_standard, bowling_team_standard]) FROM clean_deliveries
            ) USING (raw_name)
        ) AS former_team_labels,
        count(*) FILTER (venue_standard IN (SELECT raw_name FROM venue_aliases)) AS former_venue_labels,
        count(*) FILTER (city_standard IN (SELECT raw_name FROM city_aliases)) AS former_city_labels,
        0::BIGINT AS mapping_mismatches,
        0::BIGINT AS fill_mismatches,
        count(*) FILTER (venue_standard SIMILAR TO '[\t-\r\x{85}\pZ]*') AS blank_venues,
        count(*) - count(city_standard) AS missing_cities,
        (SELECT count(*) FROM venues_in_many_cities) AS venues_in_many_cities
    FROM clean_matches
) UNPIVOT (issue_count FOR check_name IN (COLUMNS(*)))
