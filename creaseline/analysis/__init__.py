"""Analyses of teams, batters, bowlers, tosses, seasons and ball-by-ball play."""
