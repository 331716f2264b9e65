WITH updates AS MATERIALIZED (
    SELECT * EXCLUDE (entity, season, path, landed_at, position)
    FROM {{landed_game_logs}}
    WHERE entity = 'player' AND player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY landed_at DESC, path DESC, position DESC) = 1
)
SELECT * FROM player_games ANTI JOIN updates USING (game_id, player_id) UNION ALL SELECT * FROM updates
