SELECT DISTINCT
    feed.* REPLACE (
        coalesce(bat.standard_name, batting_team) AS batting_team,
        coalesce(bowl.standard_name, bowling_team) AS bowling_team
    ),
    coalesce(extras_type, '') NOT IN ('wides', 'noballs') AS is_legal_delivery
FROM delivery_feed feed
LEFT JOIN team_aliases bat ON bat.raw_name = batting_team
LEFT JOIN team_aliases bowl ON bowl.raw_name = bowling_team
WHERE batsman_runs >= 0 AND extra_runs >= 0 AND total_runs = batsman_runs::BIGINT + extra_runs
    AND (is_wicket <> 1 OR player_dismissed IS NOT NULL AND dismissal_kind IS NOT NULL)
