WITH newest AS (
    SELECT DISTINCT ON (id) * EXCLUDE (issued_at) FROM match_updates ORDER BY id, issued_at DESC, update_id DESC
)
SELECT *, 'unchanged' AS change_kind, NULL::BIGINT AS applied_update_id FROM raw_matches ANTI JOIN newest USING (id)
UNION ALL
SELECT
    * EXCLUDE (update_id),
    CASE
        WHEN id NOT IN (SELECT id FROM raw_matches) THEN 'inserted'
        WHEN id IN (SELECT id FROM (SELECT * EXCLUDE (update_id) FROM newest EXCEPT FROM raw_matches)) THEN 'updated'
        ELSE 'unchanged'
    END,
    update_id
FROM newest
