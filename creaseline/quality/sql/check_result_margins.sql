WITH scores AS (
    SELECT match_id, inning, sum(total_runs)::BIGINT AS runs, sum(is_wicket)::BIGINT AS wickets
    FROM raw_deliveries
    GROUP BY match_id, inning
)
SELECT
    m.id AS match_id, opening.runs AS first_innings_runs, chase.runs AS chase_runs, chase.wickets AS chase_wickets,
    result, result_margin,
    CASE sign(opening.runs - chase.runs) WHEN 1 THEN 'runs' WHEN -1 THEN 'wickets' ELSE 'tie' END AS replayed_result,
    CASE replayed_result WHEN 'runs' THEN opening.runs - chase.runs WHEN 'wickets' THEN 10 - chase.wickets END
        AS replayed_margin,
    result = replayed_result AND result_margin IS NOT DISTINCT FROM replayed_margin AS agrees
FROM raw_matches m
JOIN scores opening ON opening.match_id = m.id AND opening.inning = 1
JOIN scores chase ON chase.match_id = m.id AND chase.inning = 2
WHERE result <> 'no result' AND method IS NULL
