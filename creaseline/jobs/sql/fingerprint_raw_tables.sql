WITH cells AS (
    SELECT
        'raw_matches' AS table_name, id AS match_id,
        [
            city, date, id::TEXT, match_type, method, player_of_match, result,
            replace(result_margin::TEXT, 'nan', 'NaN'), season, super_over,
            replace(target_overs::TEXT, 'nan', 'NaN'), replace(target_runs::TEXT, 'nan', 'NaN'),
            team1, team2, toss_decision, toss_winner, umpire1, umpire2, venue, winner
        ] AS texts
    FROM raw_matches
    UNION ALL
    SELECT
        'raw_deliveries', match_id,
        [
            ball::TEXT, batsman_runs::TEXT, batter, batting_team, bowler, bowling_team, dismissal_kind,
            extra_runs::TEXT, extras_type, fielder, inning::TEXT, is_wicket::TEXT, match_id::TEXT, non_striker,
            "over"::TEXT, player_dismissed, total_runs::TEXT
        ]
    FROM raw_deliveries
), digests AS (
    SELECT *, sha256(array_to_string([coalesce(strlen(cell) || ':' || cell, '-') FOR cell IN texts], '')) AS digest
    FROM cells
), sums AS (
    SELECT table_name, match_id, count(*) AS row_count, sum(('0x' || digest[:15])::BIGINT) AS total
    FROM digests GROUP BY table_name, match_id
)
SELECT
    table_name, match_id, row_count, (total % (1::BIGINT << 60))::BIGINT AS fingerprint,
    (sum(total) OVER (PARTITION BY table_name) % (1::BIGINT << 60))::BIGINT AS table_fingerprint
FROM sums
