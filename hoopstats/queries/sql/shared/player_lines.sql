-- One line per game and known player, with the greatest value of each column.
SELECT game_id, player_id, max(COLUMNS(* EXCLUDE (game_id, player_id)))
FROM player_games
WHERE player_id IS NOT NULL
GROUP BY game_id, player_id
