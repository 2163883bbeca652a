-- uses: team_season_summary, season_selections
SELECT
    selection, chart,
    row_number() OVER (PARTITION BY selection, chart ORDER BY 100 * successes / attempts DESC, successes DESC, team)
        AS place,
    team, attempts::BIGINT AS attempts, successes::BIGINT AS successes, 100 * successes / attempts AS percentage
FROM (
    SELECT
        selection, team,
        unnest(['win_percentage', 'toss_win_percentage', 'toss_to_match_win_percentage']) AS chart,
        unnest([sum(decided_matches), sum(matches_played), sum(toss_decided_matches)]) AS attempts,
        unnest([sum(wins), sum(toss_wins), sum(toss_match_wins)]) AS successes,
        unnest([50, 50, 25]) AS career_minimum
    FROM team_season_summary JOIN season_selections USING (season)
    GROUP BY selection, team
)
WHERE attempts >= if(selection = 'All', career_minimum, 1)
