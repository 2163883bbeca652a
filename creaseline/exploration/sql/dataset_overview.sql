UNPIVOT (
    SELECT
        count(*) AS matches, count(DISTINCT season) AS seasons, count(DISTINCT player_of_match) AS award_winners,
        count(*) FILTER (result = 'tie') AS ties, count(*) FILTER (result = 'no result') AS no_results,
        count(*) FILTER (super_over = 'Y') AS super_over_matches,
        count(*) FILTER (method = 'D/L') AS rain_method_matches,
        count(*) FILTER (result = 'no result' AND winner IS NULL) AS no_result_without_winner,
        count(*) FILTER (result IN ('tie', 'no result') AND result_margin IS NULL) AS undecided_without_margin
    FROM raw_matches
) ON COLUMNS(*) INTO NAME measure VALUE amount
UNION ALL
FROM (
    UNPIVOT (
        SELECT
            count(*) AS deliveries, count(DISTINCT batter) AS batters, count(DISTINCT bowler) AS bowlers,
            count(DISTINCT non_striker) AS non_strikers, count(DISTINCT player_dismissed) AS dismissed_players,
            count(DISTINCT fielder) AS fielders,
            coalesce(sum(total_runs), 0)::BIGINT AS total_runs, coalesce(sum(batsman_runs), 0)::BIGINT AS batter_runs,
            coalesce(sum(extra_runs), 0)::BIGINT AS extras,
            count(*) FILTER (batsman_runs = 4) AS fours, count(*) FILTER (batsman_runs = 6) AS sixes,
            count(*) FILTER (is_wicket = 0 AND player_dismissed IS NULL) AS non_wicket_without_player,
            count(*) FILTER (is_wicket = 1 AND player_dismissed IS NULL) AS wicket_without_player,
            count(*) FILTER (extra_runs > 0 AND extras_type IS NULL) AS extras_without_type
        FROM raw_deliveries
    ) ON COLUMNS(*)
)
UNION ALL
SELECT 'teams', count(DISTINCT team) FROM (SELECT unnest([team1, team2]) AS team FROM raw_matches)
UNION ALL
SELECT 'players', count(DISTINCT name)
FROM (
    SELECT unnest([batter, bowler, non_striker, player_dismissed, fielder]) AS name FROM raw_deliveries
    UNION ALL
    SELECT player_of_match FROM raw_matches
)
