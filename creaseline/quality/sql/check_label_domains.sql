-- uses: raw_columns, raw_cells
WITH seen AS (
    SELECT
        table_name, column_name, copies,
        regexp_replace(cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS bare,
        if(column_name = 'season', bare, cell) AS label
    FROM (SELECT *, count(*) AS copies FROM raw_cells GROUP BY ALL)
), documented AS (
    SELECT field_name AS column_name, list(DISTINCT allowed_label) AS allowed FROM allowed_labels GROUP BY 1
), counted AS (
    SELECT
        table_name, column_name, coalesce(allowed, []) AS allowed, list(label) AS labels,
        sum(if(bare = '', copies, 0))::BIGINT AS blank_rows,
        sum(if(NOT list_contains(allowed, label), copies, 0))::BIGINT AS unknown_rows,
        list_sort(list_distinct(list(if(NOT list_contains(allowed, label), label, NULL)))) AS unknown_labels,
        count(copies) FILTER (label IS NULL) > 0 AS has_null
    FROM raw_columns LEFT JOIN seen USING (table_name, column_name) LEFT JOIN documented USING (column_name)
    WHERE data_type = 'string'
    GROUP BY table_name, column_name, documented.allowed
)
SELECT
    table_name, column_name, blank_rows, unknown_rows, unknown_labels,
    list_sort([value FOR value IN allowed IF NOT list_contains(labels, value)]) AS unseen_labels,
    if(
        blank_rows + unknown_rows > 0
        OR column_name IN ('season', 'toss_decision', 'super_over') AND (has_null OR len(unseen_labels) > 0),
        'FAIL', 'PASS'
    ) AS status
FROM counted
