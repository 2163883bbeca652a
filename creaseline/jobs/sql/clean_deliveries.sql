SELECT
    match_id, inning::BIGINT AS inning,
    batting_team AS batting_team_raw, coalesce(bat.standard_name, batting_team) AS batting_team_standard,
    bowling_team AS bowling_team_raw, coalesce(bowl.standard_name, bowling_team) AS bowling_team_standard,
    "over"::BIGINT AS "over", ball::BIGINT AS ball, batter, bowler, non_striker,
    batsman_runs::BIGINT AS batsman_runs, extra_runs::BIGINT AS extra_runs, total_runs::BIGINT AS total_runs,
    extras_type, is_wicket::BIGINT AS is_wicket, player_dismissed, dismissal_kind, fielder,
    coalesce(extras_type, '') NOT IN ('wides', 'noballs') AS is_legal_delivery,
    is_legal_delivery::BIGINT AS legal_ball
FROM raw_deliveries
LEFT JOIN team_aliases bat ON bat.raw_name = batting_team
LEFT JOIN team_aliases bowl ON bowl.raw_name = bowling_team
