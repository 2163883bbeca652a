SELECT
    id AS match_id,
    season AS season_raw,
    regexp_replace(season, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS season_standard,
    TRY_CAST(regexp_extract(season_standard, '^[0-9]{4}') AS BIGINT) AS season_start_year,
    date AS date_raw,
    if(date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND date >= '0001', TRY_CAST(date AS DATE), NULL) AS match_date,
    year(match_date) AS match_year, month(match_date) AS match_month, day(match_date) AS match_day,
    match_type,
    m.city AS city_raw, coalesce(c.standard_name, m.city, fill.city) AS city_standard,
    m.venue AS venue_raw, coalesce(v.standard_name, m.venue) AS venue_standard,
    team1 AS team1_raw, coalesce(t1.standard_name, team1) AS team1_standard,
    team2 AS team2_raw, coalesce(t2.standard_name, team2) AS team2_standard,
    toss_winner AS toss_winner_raw, coalesce(toss.standard_name, toss_winner) AS toss_winner_standard,
    toss_decision,
    winner AS winner_raw, coalesce(won.standard_name, winner) AS winner_standard,
    player_of_match, result, result_margin, target_runs, target_overs, super_over, method, umpire1, umpire2
FROM raw_matches m
LEFT JOIN team_aliases t1 ON t1.raw_name = team1
LEFT JOIN team_aliases t2 ON t2.raw_name = team2
LEFT JOIN team_aliases toss ON toss.raw_name = toss_winner
LEFT JOIN team_aliases won ON won.raw_name = winner
LEFT JOIN venue_aliases v ON v.raw_name = m.venue
LEFT JOIN city_aliases c ON c.raw_name = m.city
LEFT JOIN venue_cities fill ON fill.venue = coalesce(v.standard_name, m.venue)
