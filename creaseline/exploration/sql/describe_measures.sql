-- uses: raw_cells
SELECT
    measure, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std_dev, min(x) AS minimum,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS maximum
FROM unnest([
    'result_margin', 'target_runs', 'target_overs', 'margin_by_runs', 'margin_by_wickets',
    'inning', 'over', 'ball', 'batsman_runs', 'extra_runs', 'total_runs', 'is_wicket'
]) measures(measure)
LEFT JOIN (
    SELECT column_name AS measure, nullif(TRY_CAST(cell AS DOUBLE), 'NaN') AS x FROM raw_cells
    UNION ALL
    SELECT 'margin_by_' || result, nullif(result_margin::VARCHAR, 'nan')::DOUBLE FROM raw_matches
) USING (measure)
GROUP BY measure
