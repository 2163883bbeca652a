WITH overs AS (
    SELECT
        match_id, inning, "over",
        count(*) FILTER (coalesce(extras_type, '') NOT IN ('wides', 'noballs')) AS legal_balls
    FROM raw_deliveries
    GROUP BY ALL
)
SELECT
    match_id, inning, this."over", this.legal_balls,
    greatest(this."over"::BIGINT - coalesce(max(other."over") FILTER (other."over" < this."over"), -1) - 1, 0)
        AS overs_missing_before,
    this."over" = max(other."over") AS ends_innings
FROM overs this JOIN overs other USING (match_id, inning)
GROUP BY match_id, inning, this."over", this.legal_balls
HAVING this.legal_balls > 6 OR (this.legal_balls < 6 AND NOT ends_innings) OR overs_missing_before > 0
