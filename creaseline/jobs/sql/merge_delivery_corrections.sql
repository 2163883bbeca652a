-- uses: corrected_deliveries
WITH fates AS (
    SELECT
        match_id, is_void, count(d.total_runs) AS copies,
        bool_and(
            (e.batting_team, e.bowling_team, e.batter, e.bowler, e.non_striker, e.batsman_runs, e.extra_runs,
                e.total_runs, e.extras_type, e.is_wicket, e.player_dismissed, e.dismissal_kind, e.fielder)
            IS NOT DISTINCT FROM
            (d.batting_team, d.bowling_team, d.batter, d.bowler, d.non_striker, d.batsman_runs, d.extra_runs,
                d.total_runs, d.extras_type, d.is_wicket, d.player_dismissed, d.dismissal_kind, d.fielder)
        ) AS same
    FROM current_events e LEFT JOIN raw_deliveries d USING (match_id, inning, "over", ball)
    GROUP BY match_id, inning, "over", ball, is_void
)
SELECT match_id, coalesce(sum(COLUMNS(* EXCLUDE (match_id))), 0)::BIGINT
FROM (
    SELECT match_id, 1 AS rows_before, total_runs AS runs_before FROM raw_deliveries
    UNION ALL BY NAME
    SELECT
        match_id,
        (NOT is_void AND copies = 0)::INT AS keys_inserted,
        (NOT is_void AND copies > 0 AND NOT (copies = 1 AND same))::INT AS keys_changed,
        (is_void AND copies > 0)::INT AS keys_deleted
    FROM fates
    UNION ALL BY NAME
    SELECT match_id, 1 AS rows_after, total_runs AS runs_after FROM corrected_deliveries
)
GROUP BY match_id
