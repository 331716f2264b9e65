SELECT entity, if(season < '2000', 'B2000', 'A2000') AS era, * EXCLUDE (entity, season, path, landed_at, position)
FROM {{landed_game_logs}}
