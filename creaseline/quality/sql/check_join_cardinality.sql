WITH balls AS (SELECT [match_id, inning, "over", ball] AS key FROM raw_deliveries),
left_sides AS (
    SELECT *, row_number() OVER () AS left_row
    FROM (
        SELECT unnest(['deliveries_to_matches', 'deliveries_to_updates']) AS join_name, key[:1] AS key FROM balls
        UNION ALL
        SELECT 'feed_to_deliveries', [match_id, inning, "over", ball] FROM delivery_feed
    )
), right_sides(join_name, key, found) AS (
    SELECT 'deliveries_to_matches', [id], true FROM raw_matches
    UNION ALL SELECT 'deliveries_to_updates', [id], true FROM match_updates
    UNION ALL SELECT 'feed_to_deliveries', key, true FROM balls
), repeated AS (
    SELECT join_name AS name FROM right_sides GROUP BY join_name, key HAVING count(*) > 1
)
SELECT *, if(repeated_right_keys = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT
        join_name, count(DISTINCT left_row) AS left_rows, count(left_row) - count(found) AS unmatched_rows,
        (SELECT count(*) FROM repeated WHERE name = joins.join_name) AS repeated_right_keys,
        count(left_row) AS joined_rows
    FROM unnest(['deliveries_to_matches', 'deliveries_to_updates', 'feed_to_deliveries']) joins(join_name)
    LEFT JOIN (FROM left_sides LEFT JOIN right_sides USING (join_name, key)) USING (join_name)
    GROUP BY joins.join_name
)
