-- uses: table_row_counts, reconciliation_totals, summary_column_totals
SELECT 'table' AS kind, table_name AS name, row_count AS amount FROM table_row_counts
UNION ALL SELECT 'view', 'v_team_overall', count(DISTINCT team) FROM team_season_summary
UNION ALL SELECT 'view', 'v_batting_career', count(DISTINCT batter) FROM batting_summary
UNION ALL SELECT 'view', 'v_bowling_career', count(DISTINCT bowler) FROM bowling_summary
UNION ALL SELECT 'view', 'v_toss_by_season', count(DISTINCT season) FROM team_appearances WHERE decided
UNION ALL SELECT 'total', * FROM (UNPIVOT reconciliation_totals ON COLUMNS(*))
UNION ALL SELECT 'violation', 'innings_without_match', count(*) FROM innings_summary WHERE season IS NULL
UNION ALL
SELECT 'difference', label, a.amount - b.amount
FROM (VALUES
    ('team_runs_scored', 'team_season_summary.total_runs_scored', 'innings_summary.total_runs'),
    ('team_runs_conceded', 'team_season_summary.total_runs_conceded', 'innings_summary.total_runs'),
    ('batting_runs', 'batting_summary.runs', 'innings_summary.batsman_runs'),
    ('bowling_legal_balls', 'bowling_summary.legal_balls', 'innings_summary.legal_balls'),
    ('team_wickets', 'team_season_summary.total_wickets_taken', 'bowling_summary.wickets')
) pairs(label, minuend, subtrahend)
JOIN summary_column_totals a ON a.name = minuend
JOIN summary_column_totals b ON b.name = subtrahend
