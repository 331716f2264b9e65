SELECT game_id, player_id, game_date, season_id, year(game_date - INTERVAL 9 MONTH) AS season_start,
       printf('%d-%02d', season_start, (season_start + 1) % 100) AS season,
       season_id[2:] = season_start::VARCHAR AS agrees
FROM player_games
