WITH margins AS (
    SELECT result, result_margin AS x FROM raw_matches WHERE result IN ('runs', 'wickets') AND isfinite(x)
), bins AS (
    SELECT
        result, min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high,
        unnest(range(1, 21)) AS bin_number
    FROM margins GROUP BY result
)
SELECT
    result, bin_number,
    low + (bin_number - 1) * (high - low) / 20 AS bin_start, low + bin_number * (high - low) / 20 AS bin_end,
    count(*) FILTER (
        20 * (x - low) >= (bin_number - 1) * (high - low)
        AND (20 * (x - low) < bin_number * (high - low) OR bin_number = 20)
    ) AS matches
FROM bins JOIN margins USING (result)
GROUP BY result, bin_number, low, high
