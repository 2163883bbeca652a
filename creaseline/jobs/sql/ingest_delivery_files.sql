-- uses: csv_records
SELECT
    file_id, line_number,
    TRY_CAST(record['match_id'] AS BIGINT) AS match_id, TRY_CAST(record['inning'] AS INT) AS inning,
    record['batting_team'] AS batting_team, record['bowling_team'] AS bowling_team,
    TRY_CAST(record['over'] AS INT) AS "over", TRY_CAST(record['ball'] AS INT) AS ball,
    record['batter'] AS batter, record['bowler'] AS bowler, record['non_striker'] AS non_striker,
    TRY_CAST(record['batsman_runs'] AS INT) AS batsman_runs, TRY_CAST(record['extra_runs'] AS INT) AS extra_runs,
    TRY_CAST(record['total_runs'] AS INT) AS total_runs, record['extras_type'] AS extras_type,
    TRY_CAST(record['is_wicket'] AS INT) AS is_wicket, record['player_dismissed'] AS player_dismissed,
    record['dismissal_kind'] AS dismissal_kind, record['fielder'] AS fielder
FROM csv_records
WHERE dataset = 'deliveries'
    AND list_count([match_id, inning, "over", ball, batsman_runs, extra_runs, total_runs, is_wicket]) = 8
    AND list_bool_and([
        record[name] SIMILAR TO '-?[0-9]+'
        FOR name IN ['match_id', 'inning', 'over', 'ball', 'batsman_runs', 'extra_runs', 'total_runs', 'is_wicket']
    ])
