-- uses: batting_leaderboards
SELECT * EXCLUDE (board, fours, sixes, boundary_percentage) FROM batting_leaderboards WHERE board = 'runs'
