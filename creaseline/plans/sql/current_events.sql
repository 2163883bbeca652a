SELECT * FROM delivery_feed
QUALIFY row_number() OVER (PARTITION BY match_id, inning, "over", ball ORDER BY revision DESC, event_id DESC) = 1
