SELECT
    name, regexp_replace(lower(name), '[.\t-\r\x{85}\pZ]', '', 'g') AS name_key, occurrences,
    count(*) OVER (PARTITION BY name_key) AS variants,
    first(name) OVER (PARTITION BY name_key ORDER BY occurrences DESC, name) AS suggested_name
FROM (
    SELECT name, count(*) AS occurrences
    FROM (
        SELECT unnest([batter, bowler, non_striker, player_dismissed, fielder]) AS name FROM raw_deliveries
        UNION ALL
        SELECT player_of_match FROM raw_matches
    )
    GROUP BY name
)
WHERE name_key <> ''
QUALIFY variants > 1
