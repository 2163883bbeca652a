-- uses: season_selections
SELECT
    selection, toss_decision, if(toss_winner_standard = winner_standard, 'also won', 'did not win') AS outcome,
    count(*) AS matches, (sum(matches) OVER (PARTITION BY selection, toss_decision))::BIGINT AS decision_matches,
    100 * matches / decision_matches AS share_percent
FROM clean_matches JOIN season_selections ON season = season_standard
WHERE result IN ('runs', 'wickets') AND toss_decision IS NOT NULL
GROUP BY selection, toss_decision, outcome
