-- uses: raw_cells
SELECT
    field_name, label, count(*) AS row_count,
    100 * row_count / sum(row_count) OVER (PARTITION BY field_name) AS share_percent,
    row_number() OVER (PARTITION BY field_name ORDER BY row_count DESC, label) AS place
FROM (
    SELECT column_name AS field_name, cell AS label FROM raw_cells
    WHERE column_name IN ('season', 'match_type', 'result', 'toss_decision', 'venue', 'city', 'dismissal_kind')
    UNION ALL
    SELECT 'venue_without_city', venue FROM raw_matches WHERE city IS NULL
)
WHERE label IS NOT NULL
GROUP BY field_name, label
