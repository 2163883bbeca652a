-- uses: team_season_summary, season_selections
SELECT
    selection, metric, team, metric_value,
    rank() OVER (PARTITION BY selection, metric ORDER BY metric_value DESC NULLS LAST) AS metric_rank
FROM (
    SELECT
        selection, team, unnest(['Wins', 'Win %', 'Runs Scored', 'Wickets Taken']) AS metric,
        unnest([
            sum(wins), 100 * sum(wins) / nullif(sum(decided_matches), 0),
            sum(total_runs_scored), sum(total_wickets_taken)
        ]) AS metric_value
    FROM team_season_summary JOIN season_selections USING (season)
    GROUP BY selection, team
)
