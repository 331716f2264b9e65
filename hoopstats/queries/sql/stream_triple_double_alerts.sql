WITH feats AS (FROM player_games WHERE pts >= 20 AND reb >= 10 AND ast >= 10)
SELECT DISTINCT game_id, game_date, team_id, a.player_id AS player_a, b.player_id AS player_b
FROM feats a JOIN feats b USING (game_id, game_date, team_id)
WHERE a.player_id < b.player_id
