-- uses: ingest_match_files, ingest_delivery_files
WITH versions AS (
    SELECT *, 'raw' AS match_source FROM raw_matches
    UNION ALL BY NAME
    SELECT *, 'file' AS match_source FROM ingest_match_files
    WHERE (season || date || venue || team1 || team2 || result) IS NOT NULL
    UNION ALL BY NAME
    SELECT *, 'update' AS match_source FROM match_updates
), standing AS (
    SELECT DISTINCT ON (id) * EXCLUDE (issued_at, update_id, file_id, line_number) FROM versions
    ORDER BY id, issued_at DESC NULLS LAST, update_id DESC, file_id DESC NULLS LAST, line_number DESC
), balls AS (
    SELECT *, 'raw' AS origin FROM raw_deliveries
    UNION ALL BY NAME
    SELECT *, 'file' AS origin FROM ingest_delivery_files WHERE (batting_team || bowling_team) IS NOT NULL
    UNION ALL BY NAME
    SELECT DISTINCT *, 'feed' AS origin FROM delivery_feed
), newest AS (
    FROM balls QUALIFY 1 = rank() OVER (
        PARTITION BY match_id, inning, "over", ball
        ORDER BY revision DESC NULLS LAST, event_id DESC, file_id DESC NULLS LAST, line_number DESC
    )
), totals AS (
    SELECT
        match_id AS id, count(*) FILTER (origin = 'raw') AS raw_rows, count(*) FILTER (origin = 'file') AS file_rows,
        count(*) FILTER (origin = 'feed') AS feed_rows, sum(total_runs)::BIGINT AS total_runs,
        sum(is_wicket)::BIGINT AS wickets
    FROM newest WHERE is_void IS NOT TRUE GROUP BY match_id
)
SELECT * REPLACE (
    coalesce(raw_rows, 0) AS raw_rows, coalesce(file_rows, 0) AS file_rows, coalesce(feed_rows, 0) AS feed_rows,
    coalesce(total_runs, 0) AS total_runs, coalesce(wickets, 0) AS wickets
)
FROM standing FULL JOIN totals USING (id)
