-- uses: check_label_domains, check_keys_and_references, check_match_rules, check_delivery_rules
-- uses: check_standard_labels, reconcile_raw_and_clean
SELECT
    coalesce(grouped, 'All') AS category, count(*) AS checks, count(*) FILTER (status = 'PASS') AS passed,
    count(*) FILTER (status = 'WARN') AS warned, count(*) FILTER (status = 'FAIL') AS failed, failed = 0 AS ready
FROM (
    SELECT 'domains' AS grouped, status FROM check_label_domains
    UNION ALL SELECT 'keys', status FROM check_keys_and_references
    UNION ALL SELECT 'matches', status FROM check_match_rules
    UNION ALL SELECT 'deliveries', status FROM check_delivery_rules
    UNION ALL SELECT 'labels', status FROM check_standard_labels
    UNION ALL SELECT 'data_loss', status FROM reconcile_raw_and_clean
)
GROUP BY ROLLUP (grouped)
