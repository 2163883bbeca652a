-- uses: clean_deliveries
SELECT
    match_id, inning, partnership_number,
    list_sort(list_distinct(list(batter) || list(non_striker))) AS players,
    sum(total_runs)::BIGINT AS runs, sum(legal_ball)::BIGINT AS legal_balls, bool_and(is_wicket <> 1) AS unbroken
FROM clean_deliveries
JOIN (
    SELECT
        match_id, inning, "over", ball,
        (1 + sum(fell) OVER (PARTITION BY match_id, inning ORDER BY "over", ball) - fell)::BIGINT AS partnership_number
    FROM (SELECT match_id, inning, "over", ball, bool_or(is_wicket = 1)::INT AS fell FROM clean_deliveries GROUP BY ALL)
) USING (match_id, inning, "over", ball)
GROUP BY match_id, inning, partnership_number
