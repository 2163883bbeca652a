-- uses: clean_matches
SELECT
    venue_standard AS venue, count(DISTINCT city_standard) AS city_count,
    list_sort(list_distinct(list(city_standard))) AS cities, count(*) AS matches
FROM clean_matches
GROUP BY venue HAVING city_count > 1
