-- uses: quarantine_bad_matches, team_appearances, scored_balls
SELECT
    season, quarantined_matches, matches, coalesce(innings, 0) AS innings, teams,
    coalesce(COLUMNS(['batters', 'bowlers', 'total_runs', 'batter_runs', 'extras', 'legal_balls', 'bowler_wickets']), 0)
FROM (
    SELECT
        season,
        count(DISTINCT match_id) FILTER (reasons IS NOT NULL) AS quarantined_matches,
        count(DISTINCT match_id) FILTER (reasons IS NULL) AS matches,
        count(DISTINCT team) FILTER (reasons IS NULL) AS teams
    FROM team_appearances LEFT JOIN quarantine_bad_matches USING (match_id)
    GROUP BY season
)
LEFT JOIN (
    SELECT
        season, count(DISTINCT (match_id, inning)) AS innings,
        count(DISTINCT batter) AS batters, count(DISTINCT bowler) AS bowlers,
        sum(total_runs)::BIGINT AS total_runs, sum(batsman_runs)::BIGINT AS batter_runs,
        sum(extra_runs)::BIGINT AS extras, sum(legal_ball)::BIGINT AS legal_balls,
        sum(credited)::BIGINT AS bowler_wickets
    FROM scored_balls ANTI JOIN quarantine_bad_matches USING (match_id)
    GROUP BY season
) USING (season)
