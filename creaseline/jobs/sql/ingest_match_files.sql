-- uses: csv_records
SELECT
    file_id, line_number, TRY_CAST(record['id'] AS BIGINT) AS id,
    record['season'] AS season, record['city'] AS city, record['date'] AS date, record['match_type'] AS match_type,
    record['player_of_match'] AS player_of_match, record['venue'] AS venue,
    record['team1'] AS team1, record['team2'] AS team2,
    record['toss_winner'] AS toss_winner, record['toss_decision'] AS toss_decision,
    record['winner'] AS winner, record['result'] AS result,
    TRY_CAST(record['result_margin'] AS DOUBLE) AS result_margin,
    TRY_CAST(record['target_runs'] AS DOUBLE) AS target_runs,
    TRY_CAST(record['target_overs'] AS DOUBLE) AS target_overs,
    record['super_over'] AS super_over, record['method'] AS method,
    record['umpire1'] AS umpire1, record['umpire2'] AS umpire2
FROM csv_records
WHERE dataset = 'matches' AND record['id'] SIMILAR TO '-?[0-9]+' AND id IS NOT NULL AND list_bool_and([
    coalesce(record[name], '0') SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
    FOR name IN ['result_margin', 'target_runs', 'target_overs']
])
