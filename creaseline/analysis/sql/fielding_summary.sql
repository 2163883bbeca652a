-- uses: scored_balls
SELECT
    season, taker AS fielder,
    count(*) FILTER (dismissal_kind LIKE 'caught%') AS catches,
    count(*) FILTER (dismissal_kind = 'stumped') AS stumpings,
    count(*) FILTER (dismissal_kind = 'run out') AS run_outs,
    count(*) AS dismissals
FROM (
    SELECT season, fielder AS taker, dismissal_kind FROM scored_balls
    WHERE dismissal_kind IN ('caught', 'stumped', 'run out')
    UNION ALL
    SELECT season, bowler, dismissal_kind FROM scored_balls WHERE dismissal_kind = 'caught and bowled'
)
WHERE season IS NOT NULL AND taker IS NOT NULL
GROUP BY season, taker
