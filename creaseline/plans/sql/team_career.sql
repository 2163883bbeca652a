-- uses: team_season_summary
-- In all statements, (200 * n + d) // (2 * d) / 100 is n / d rounded half up to two decimals, without doubles.
SELECT
    team, seasons_played, matches_played, decided_matches, wins, losses, ties, no_results,
    (20000 * wins + decided_matches) // nullif(2 * decided_matches, 0) / 100 AS win_percentage,
    total_runs_scored, total_runs_conceded, total_wickets_taken, toss_wins, toss_decided_matches, toss_match_wins,
    (20000 * toss_match_wins + toss_decided_matches) // nullif(2 * toss_decided_matches, 0) / 100
        AS toss_to_match_win_percentage
FROM (
    SELECT team, count(*) AS seasons_played, sum(COLUMNS(* EXCLUDE (season, team)))::BIGINT
    FROM team_season_summary GROUP BY team
)
