SELECT DISTINCT game_id, game_date,
       strftime(game_date - INTERVAL 9 MONTH, '%Y-') || strftime(game_date + INTERVAL 3 MONTH, '%y') AS season
FROM team_games
