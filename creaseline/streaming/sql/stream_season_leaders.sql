-- uses: clean_matches, current_events
SELECT
    season, board, row_number() OVER (PARTITION BY season, board ORDER BY sum(credit) DESC, player) AS place,
    player, sum(credit)::BIGINT AS amount, count(DISTINCT match_id) AS matches
FROM (
    SELECT
        match_id, season_standard AS season, unnest(['runs', 'wickets']) AS board, unnest([batter, bowler]) AS player,
        unnest([
            batsman_runs,
            if(dismissal_kind IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket'), 1, 0)
        ]) AS credit
    FROM current_events JOIN clean_matches USING (match_id)
    WHERE NOT is_void
)
WHERE player IS NOT NULL
GROUP BY season, board, player
QUALIFY place <= 10
