-- uses: current_events
SELECT * FROM raw_deliveries ANTI JOIN current_events USING (match_id, inning, "over", ball)
UNION ALL
SELECT * EXCLUDE (event_id, bowled_at, sent_at, revision, is_void) FROM current_events WHERE NOT is_void
