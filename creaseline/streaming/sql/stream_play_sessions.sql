WITH paced AS (
    SELECT *, epoch_us(bowled_at) - lag(epoch_us(bowled_at)) OVER (PARTITION BY match_id ORDER BY bowled_at) AS pause
    FROM delivery_feed
), numbered AS (
    SELECT *, count(*) FILTER (pause > 900000000) OVER (PARTITION BY match_id ORDER BY bowled_at) AS spell FROM paced
)
SELECT
    match_id, min(bowled_at) AS first_ball_at, max(bowled_at) AS last_ball_at, count(DISTINCT event_id) AS events,
    (epoch_us(first_ball_at) - lag(epoch_us(last_ball_at)) OVER (PARTITION BY match_id ORDER BY spell)) / 1e6
        AS break_seconds
FROM numbered
GROUP BY match_id, spell
