-- The key and date of every row of the five fact tables.
SELECT 'player_games' AS table_name, game_id, player_id AS member_id, game_date FROM player_games
UNION ALL SELECT 'team_games', game_id, team_id, game_date FROM team_games
UNION ALL SELECT 'player_detail', game_id, player_id, game_date FROM player_detail
UNION ALL SELECT 'player_advanced', game_id, player_id, game_date FROM player_advanced
UNION ALL SELECT 'team_advanced', game_id, team_id, game_date FROM team_advanced
