-- uses: raw_columns, raw_cells
SELECT
    table_name, column_name, data_type,
    count(cell) AS non_null_rows, count(raw_cells.column_name) - count(cell) AS missing_rows,
    100 * missing_rows / nullif(non_null_rows + missing_rows, 0) AS missing_percent,
    count(DISTINCT cell) AS distinct_values
FROM raw_columns LEFT JOIN raw_cells USING (table_name, column_name)
GROUP BY table_name, column_name, data_type
