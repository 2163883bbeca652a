SELECT
    file_id, file_name, strlen(csv_text) AS size_bytes,
    CASE sha256(csv_text) = lower(recorded_sha256) WHEN true THEN 'PASS' WHEN false THEN 'FAIL' ELSE 'WARN' END
        AS status
FROM source_files
