-- uses: match_summary
SELECT
    filters, season, team, venue, stage, count(*) AS matches,
    count(*) FILTER (result = 'runs') AS won_by_runs, count(*) FILTER (result = 'wickets') AS won_by_wickets,
    count(*) FILTER (result = 'tie') AS ties, count(*) FILTER (result = 'no result') AS no_results,
    sum(match_total_runs)::BIGINT AS total_runs, sum(match_bowler_wickets)::BIGINT AS bowler_wickets,
    100 * count(*) FILTER (result IN ('runs', 'wickets') AND converted) / nullif(won_by_runs + won_by_wickets, 0)
        AS toss_winner_win_percentage
FROM (
    SELECT DISTINCT
        match_id, result, match_total_runs, match_bowler_wickets, toss_winner = winning_team AS converted, filters,
        if(contains(filters, 'season'), season_label, 'All') AS season,
        if(contains(filters, 'team'), side, 'All') AS team,
        if(contains(filters, 'venue'), venue, 'All') AS venue,
        if(contains(filters, 'stage'), coalesce(match_stage, 'Unknown'), 'All') AS stage
    FROM (
        SELECT *, unnest([
            'none', 'season', 'team', 'venue', 'stage',
            'season+team', 'season+venue', 'season+stage', 'team+venue', 'team+stage', 'venue+stage',
            'season+team+venue', 'season+team+stage', 'season+venue+stage', 'team+venue+stage',
            'season+team+venue+stage'
        ]) AS filters
        FROM (SELECT *, unnest([team1, team2]) AS side FROM match_summary)
    )
)
GROUP BY filters, season, team, venue, stage
