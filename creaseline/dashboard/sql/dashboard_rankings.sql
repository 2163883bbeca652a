-- uses: batter_details_by_selection, bowler_details_by_selection
SELECT
    selection, sheet, row_number() OVER (PARTITION BY selection, sheet ORDER BY amount DESC, name) AS place,
    name, amount
FROM (
    SELECT selection, 'wins_by_team' AS sheet, winner_standard AS name, count(*) AS amount
    FROM clean_matches JOIN season_selections ON season = season_standard WHERE name IS NOT NULL GROUP BY ALL
    UNION ALL SELECT selection, 'top_batters', batter, runs FROM batter_details_by_selection
    UNION ALL SELECT selection, 'top_bowlers', bowler, wickets FROM bowler_details_by_selection
)
QUALIFY place <= 10 OR sheet = 'wins_by_team'
