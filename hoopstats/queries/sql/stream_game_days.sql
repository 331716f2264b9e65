SELECT * EXCLUDE (season, path, landed_at, position) FROM {{landed_game_logs}}
