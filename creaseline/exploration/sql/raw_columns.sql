SELECT
    table_name, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type
FROM (
    SELECT 'raw_matches' AS table_name, * FROM (DESCRIBE raw_matches)
    UNION ALL
    SELECT 'raw_deliveries', * FROM (DESCRIBE raw_deliveries)
)
