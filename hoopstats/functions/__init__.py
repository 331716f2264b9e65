"""Column expressions for game-log data: seasons, matchups, stat lines and feed values."""
