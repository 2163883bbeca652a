-- uses: batter_details_by_selection, bowler_details_by_selection
SELECT
    selection, chart,
    row_number() OVER (PARTITION BY selection, chart ORDER BY if(chart = 'economy_rate', amount, -amount), player)
        AS place,
    player, amount
FROM (
    SELECT
        selection, batter AS player, qualified,
        unnest(['runs', 'fours', 'sixes', 'strike_rate']) AS chart, unnest([runs, fours, sixes, strike_rate]) AS amount
    FROM batter_details_by_selection
    UNION ALL
    SELECT selection, bowler, qualified, unnest(['wickets', 'economy_rate']), unnest([wickets, economy_rate])
    FROM bowler_details_by_selection
)
WHERE qualified OR chart NOT LIKE '%rate'
QUALIFY place <= 15
