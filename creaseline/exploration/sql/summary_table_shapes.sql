-- uses: summary_cells
SELECT
    table_name, max(cells) AS row_count, count(*) AS column_count, sum(empty)::BIGINT AS null_cells,
    string_agg(column_name, ', ' ORDER BY position) AS column_names
FROM (
    SELECT
        table_name, column_name, position,
        count(*) FILTER (present) AS cells, count(*) FILTER (present AND cell IS NULL) AS empty
    FROM summary_cells GROUP BY ALL
)
GROUP BY table_name
