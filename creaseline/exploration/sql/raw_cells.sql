SELECT 'raw_matches' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_matches) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_deliveries', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_deliveries) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
