-- uses: summary_column_totals
SELECT
    split_part(summed, '.', 1) AS table_name, split_part(summed, '.', 2) AS column_name,
    origin.amount AS source_total, summary.amount AS summary_total, summary_total - source_total AS difference,
    if(difference = 0, 'PASS', 'FAIL') AS status
FROM (VALUES
    ('match_summary.match_total_runs', 'balls.total_runs'),
    ('innings_summary.total_runs', 'balls.total_runs'),
    ('innings_summary.batsman_runs', 'balls.batsman_runs'),
    ('innings_summary.extra_runs', 'balls.extra_runs'),
    ('innings_summary.recorded_deliveries', 'balls.n'),
    ('innings_summary.legal_balls', 'balls.legal_ball'),
    ('team_season_summary.total_runs_scored', 'balls.total_runs'),
    ('team_season_summary.total_runs_conceded', 'balls.total_runs'),
    ('team_season_summary.total_wickets_taken', 'bowling_summary.wickets'),
    ('team_season_summary.total_wickets_lost', 'bowling_summary.wickets'),
    ('batting_summary.runs', 'balls.batsman_runs'),
    ('bowling_summary.wickets', 'balls.credited'),
    ('bowling_summary.legal_balls', 'balls.legal_ball'),
    ('bowling_summary.runs_conceded', 'balls.charged')
) pairs(summed, expected)
JOIN summary_column_totals summary ON summary.name = summed
JOIN summary_column_totals origin ON origin.name = expected
