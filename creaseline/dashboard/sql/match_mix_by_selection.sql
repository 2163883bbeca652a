-- uses: match_summary, season_selections
SELECT
    selection, chart, label, count(*) AS matches,
    100 * matches / sum(matches) OVER (PARTITION BY selection, chart) AS share_percent
FROM (
    SELECT
        selection, unnest(['result', 'toss_decision', 'match_stage']) AS chart,
        unnest([result, toss_decision, match_stage]) AS label
    FROM match_summary JOIN season_selections ON season = season_label
)
GROUP BY selection, chart, label
