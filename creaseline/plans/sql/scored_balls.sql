-- uses: clean_matches, clean_deliveries
SELECT
    d.*,
    m.season_standard AS season,
    (extras_type IS DISTINCT FROM 'wides')::INT AS faced,
    (is_legal_delivery AND total_runs = 0)::INT AS dot,
    (batsman_runs = 4)::INT AS four,
    (batsman_runs = 6)::INT AS six,
    if(dismissal_kind IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket'), 1, 0) AS credited,
    total_runs - if(extras_type IN ('byes', 'legbyes', 'penalty'), extra_runs, 0) AS charged
FROM clean_deliveries d
LEFT JOIN clean_matches m USING (match_id)
