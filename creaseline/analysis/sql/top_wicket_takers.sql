-- uses: bowling_leaderboards
SELECT * EXCLUDE (board, overs_bowled) FROM bowling_leaderboards WHERE board = 'wickets'
