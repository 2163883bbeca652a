-- uses: summary_table_shapes
WITH layouts(table_name, distinct_keys, required) AS (
    SELECT 'match_summary', count(DISTINCT match_id), ['match_id', 'season_label', 'match_date', 'team1', 'team2']
    FROM match_summary
    UNION ALL
    SELECT 'innings_summary', count(DISTINCT (match_id, inning)), ['season', 'batting_team', 'bowling_team']
    FROM innings_summary
    UNION ALL
    SELECT 'team_season_summary', count(DISTINCT (season, team)), ['matches_played', 'wins', 'decided_matches']
    FROM team_season_summary
    UNION ALL
    SELECT 'batting_summary', count(DISTINCT (season, batter)), ['runs', 'balls_faced', 'dismissals']
    FROM batting_summary
    UNION ALL
    SELECT 'bowling_summary', count(DISTINCT (season, bowler)), ['legal_balls', 'runs_conceded', 'wickets']
    FROM bowling_summary
)
SELECT
    table_name, row_count, column_count, null_cells, row_count - distinct_keys AS repeated_keys,
    count(*) FILTER (present AND cell IS NULL AND list_contains(required, column_name)) AS required_nulls,
    count(*) FILTER (cell SIMILAR TO '[\t-\r\x{85}\pZ]*') AS blank_cells,
    list_sort(list_distinct(list(DISTINCT if(present AND cell IS NULL AND column_name NOT IN (
        'winning_team', 'result_margin', 'player_of_match', 'method', 'toss_winner_is_match_winner', 'losing_team',
        'win_margin_type', 'batting_average', 'boundary_percentage'
    ), column_name, NULL)))) AS undocumented_null_columns,
    if(repeated_keys + required_nulls + blank_cells + len(undocumented_null_columns) = 0, 'PASS', 'FAIL') AS status
FROM summary_table_shapes JOIN layouts USING (table_name) JOIN summary_cells USING (table_name)
GROUP BY table_name, row_count, column_count, null_cells, distinct_keys
