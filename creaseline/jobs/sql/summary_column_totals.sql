-- uses: match_summary, innings_summary, team_season_summary, batting_summary, bowling_summary
SELECT table_name || '.' || column_name AS name, amount
FROM (
    SELECT 'match_summary' AS table_name, coalesce(sum(COLUMNS('runs')), 0)::BIGINT FROM match_summary
    UNION ALL BY NAME
    SELECT 'innings_summary' AS table_name, coalesce(sum(COLUMNS('runs|balls|deliveries')), 0)::BIGINT
    FROM innings_summary
    UNION ALL BY NAME
    SELECT 'team_season_summary' AS table_name, coalesce(sum(COLUMNS('^total')), 0)::BIGINT FROM team_season_summary
    UNION ALL BY NAME
    SELECT 'batting_summary' AS table_name, coalesce(sum(COLUMNS('^runs')), 0)::BIGINT FROM batting_summary
    UNION ALL BY NAME
    SELECT 'bowling_summary' AS table_name, coalesce(sum(COLUMNS('runs|balls|wickets')), 0)::BIGINT FROM bowling_summary
    UNION ALL BY NAME
    SELECT 'balls' AS table_name, count(*) AS n, coalesce(sum(COLUMNS('runs|legal_ball|credited|charged')), 0)::BIGINT
    FROM scored_balls
) UNPIVOT (amount FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
