-- uses: clean_matches
SELECT
    season_raw, season_standard, season_start_year, count(*) AS matches,
    min(match_date) AS first_date, max(match_date) AS last_date,
    list_sort(list_distinct(list(match_year))) AS observed_years,
    row_number() OVER (ORDER BY first_date NULLS LAST, season_raw) AS season_order
FROM clean_matches
GROUP BY season_raw, season_standard, season_start_year
