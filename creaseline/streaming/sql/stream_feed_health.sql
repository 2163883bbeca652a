SELECT
    to_timestamp(floor(epoch_us(bowled_at) / 3600e6) * 3600) AS window_start,
    count(*) AS received_rows, count(DISTINCT event_id) AS events, count(DISTINCT match_id) AS matches,
    count(DISTINCT event_id) FILTER (revision > 1) AS corrections,
    count(DISTINCT event_id) FILTER (is_void) AS voids,
    count(DISTINCT event_id) FILTER (epoch_us(sent_at) - epoch_us(bowled_at) > 600000000) AS late_events,
    count(DISTINCT event_id) FILTER (total_runs <> batsman_runs::BIGINT + extra_runs) AS bad_totals,
    max(epoch_us(sent_at) - epoch_us(bowled_at)) / 1e6 AS max_delay_seconds
FROM delivery_feed
GROUP BY window_start
