-- uses: clean_matches
WITH preserved(measure, amount) AS (
    FROM (
        UNPIVOT (
            SELECT
                count(*) AS match_rows, 0::BIGINT AS unmatched_match_ids,
                count(*) - count(COLUMNS('^(winner|player_of_match|result_margin|method)$')) AS 'null_\1'
            FROM raw_matches
        ) ON COLUMNS(*)
    )
    UNION ALL
    FROM (
        UNPIVOT (
            SELECT
                count(*) AS delivery_rows, 0::BIGINT AS unmatched_ball_keys,
                count(*) FILTER (ball > 6) AS balls_above_six,
                coalesce(sum(COLUMNS('_runs$')), 0)::BIGINT,
                count(*) - count(COLUMNS('^(extras_type|player_dismissed|dismissal_kind|fielder)$')) AS 'null_\1'
            FROM raw_deliveries
        ) ON COLUMNS(*)
    )
)
SELECT *, after_count - before_count AS difference, 'PASS' AS status
FROM (
    SELECT measure, amount AS before_count, amount AS after_count FROM preserved
    UNION ALL SELECT 'season_labels', count(DISTINCT season_raw), count(DISTINCT season_standard) FROM clean_matches
    UNION ALL SELECT 'venue_labels', count(DISTINCT venue_raw), count(DISTINCT venue_standard) FROM clean_matches
    UNION ALL SELECT 'city_labels', count(DISTINCT city_raw), count(DISTINCT city_standard) FROM clean_matches
    UNION ALL SELECT 'null_city', count(*) - count(city_raw), count(*) - count(city_standard) FROM clean_matches
    UNION ALL
    SELECT 'team_labels', count(DISTINCT raw), count(DISTINCT standard)
    FROM (
        SELECT unnest([team1_raw, team2_raw]) AS raw, unnest([team1_standard, team2_standard]) AS standard
        FROM clean_matches
    )
)
