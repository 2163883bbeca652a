-- uses: match_summary
SELECT
    season, count(*) AS matches,
    coalesce(sum(match_total_runs), 0)::BIGINT AS total_runs,
    coalesce(sum(match_batsman_runs), 0)::BIGINT AS batter_runs,
    coalesce(sum(match_extra_runs), 0)::BIGINT AS extras,
    coalesce(sum(match_bowler_wickets), 0)::BIGINT AS bowler_wickets
FROM raw_matches JOIN match_summary ON id = match_id
GROUP BY season
