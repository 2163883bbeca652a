WITH lines AS (
    SELECT file_id, dataset, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_number
    FROM (SELECT *, string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS pieces FROM source_files)
), split AS (
    SELECT *, [
        if(field SIMILAR TO '(?s)".*"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM lines
)
SELECT
    file_id, body.dataset, body.line_number,
    map(head.fields, [if(f IN ('', 'NA', 'N/A', 'NaN', 'null', 'None'), NULL, f) FOR f IN body.fields]) AS record
FROM split body JOIN split head USING (file_id)
WHERE head.line_number = 1 AND body.line_number > 1 AND body.line <> '' AND len(body.fields) = len(head.fields)
