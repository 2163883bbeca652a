-- uses: team_appearances, scored_balls
SELECT
    season, team,
    count(DISTINCT match_id) AS matches_played,
    count(*) FILTER (decided) AS decided_matches,
    count(*) FILTER (decided AND team = winner) AS wins,
    count(*) FILTER (decided AND team IS DISTINCT FROM winner) AS losses,
    count(*) FILTER (result = 'tie') AS ties,
    count(*) FILTER (result = 'no result') AS no_results,
    100 * wins / nullif(decided_matches, 0) AS win_percentage,
    coalesce(any_value(batting.runs), 0)::BIGINT AS total_runs_scored,
    coalesce(any_value(bowling.runs), 0)::BIGINT AS total_runs_conceded,
    total_runs_scored / matches_played AS average_runs_scored,
    total_runs_conceded / matches_played AS average_runs_conceded,
    coalesce(any_value(bowling.wickets), 0)::BIGINT AS total_wickets_taken,
    coalesce(any_value(batting.wickets), 0)::BIGINT AS total_wickets_lost,
    count(*) FILTER (team = toss_winner) AS toss_wins,
    count(*) FILTER (team = toss_winner AND decided) AS toss_decided_matches,
    count(*) FILTER (team = toss_winner AND decided AND team = winner) AS toss_match_wins,
    100 * toss_match_wins / nullif(toss_decided_matches, 0) AS toss_to_match_win_percentage
FROM team_appearances
LEFT JOIN (
    SELECT season, batting_team_standard AS team, sum(total_runs) AS runs, sum(credited) AS wickets
    FROM scored_balls GROUP BY 1, 2
) batting USING (season, team)
LEFT JOIN (
    SELECT season, bowling_team_standard AS team, sum(total_runs) AS runs, sum(credited) AS wickets
    FROM scored_balls GROUP BY 1, 2
) bowling USING (season, team)
GROUP BY season, team
