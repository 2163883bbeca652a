-- uses: clean_deliveries
SELECT
    extras_type, dismissal_kind, is_legal_delivery, count(*) AS row_count,
    count(*) FILTER (ball > 6) AS balls_above_six,
    count(fielder) AS fielder_present, count(*) - count(fielder) AS fielder_missing
FROM clean_deliveries
GROUP BY ALL
