-- uses: match_summary, innings_summary, team_season_summary, batting_summary, bowling_summary
-- The outer joins leave an empty table one row that is not present, so that its columns are still listed.
SELECT table_name, present, unnest(json_keys(record)) AS column_name, unnest(record ->> '$.*') AS cell,
    generate_subscripts(json_keys(record), 1) AS position
FROM (
    SELECT table_name, t.match_id IS NOT NULL AS present, to_json(t) AS record
    FROM (SELECT 'match_summary' AS table_name) LEFT JOIN match_summary t ON true
    UNION ALL
    SELECT name, t.match_id IS NOT NULL, to_json(t)
    FROM (SELECT 'innings_summary' AS name) LEFT JOIN innings_summary t ON true
    UNION ALL
    SELECT name, t.season IS NOT NULL, to_json(t)
    FROM (SELECT 'team_season_summary' AS name) LEFT JOIN team_season_summary t ON true
    UNION ALL
    SELECT name, t.season IS NOT NULL, to_json(t)
    FROM (SELECT 'batting_summary' AS name) LEFT JOIN batting_summary t ON true
    UNION ALL
    SELECT name, t.season IS NOT NULL, to_json(t)
    FROM (SELECT 'bowling_summary' AS name) LEFT JOIN bowling_summary t ON true
)
