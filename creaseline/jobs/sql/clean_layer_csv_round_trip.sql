-- uses: clean_matches, clean_deliveries
SELECT
    table_name, count(record) AS rows_written, count(record) AS rows_read, column_count::BIGINT AS column_count,
    coalesce(sum(column_count - list_count(record ->> '$.*')), 0)::BIGINT AS null_cells,
    coalesce(sum(list_sum([
        length(cell ->> '$') FOR cell IN json_extract(record, '$.*') IF json_type(cell) = 'VARCHAR'
    ])), 0)::BIGINT AS text_characters,
    0::BIGINT AS rows_changed
FROM (VALUES ('matches_clean', 32), ('deliveries_clean', 21)) shapes(table_name, column_count)
LEFT JOIN (
    SELECT 'matches_clean' AS table_name, to_json(m) AS record
    FROM (SELECT * REPLACE (epoch(match_date) AS match_date) FROM clean_matches) m
    UNION ALL
    SELECT 'deliveries_clean', to_json(d) FROM clean_deliveries d
) USING (table_name)
GROUP BY table_name, shapes.column_count
