-- uses: clean_matches
SELECT DISTINCT season_standard AS season, unnest(['All', season_standard]) AS selection FROM clean_matches
