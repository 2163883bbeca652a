-- uses: scored_balls
WITH at_crease AS (
    SELECT *, unnest([batter, non_striker, player_dismissed]) AS player, unnest([1, 2, 3]) AS part FROM scored_balls
), batting AS (
    SELECT
        match_id, inning, player, min(["over", ball, (part > 1)::BIGINT]) AS arrival,
        sum(if(part = 1, batsman_runs, 0))::BIGINT AS runs, sum(if(part = 1, faced, 0))::BIGINT AS balls,
        bool_or(part = 3 AND dismissal_kind IS DISTINCT FROM 'retired hurt') AS dismissed,
        first(dismissal_kind ORDER BY "over", ball, dismissal_kind NULLS LAST)
            FILTER (part = 3 AND dismissal_kind IS DISTINCT FROM 'retired hurt') AS how_out
    FROM at_crease WHERE player IS NOT NULL GROUP BY match_id, inning, player
), overs AS (
    SELECT
        match_id, inning, bowler AS player, min(["over", ball]) AS arrival,
        sum(charged) AS conceded, sum(legal_ball) AS legal, sum(credited) AS taken
    FROM scored_balls WHERE bowler IS NOT NULL GROUP BY match_id, inning, bowler, "over"
)
SELECT
    match_id, inning, 'batting' AS player_role, player,
    row_number() OVER (PARTITION BY match_id, inning ORDER BY arrival, player) AS place,
    runs, balls, dismissed, how_out, NULL::BIGINT AS wickets, NULL::BIGINT AS maidens
FROM batting
UNION ALL
SELECT
    match_id, inning, 'bowling', player,
    row_number() OVER (PARTITION BY match_id, inning ORDER BY min(arrival), player),
    sum(conceded)::BIGINT, sum(legal)::BIGINT, NULL, NULL, sum(taken)::BIGINT,
    count(*) FILTER (legal >= 6 AND conceded = 0)
FROM overs GROUP BY match_id, inning, player
