SELECT player_id, player_name,
       count(*) OVER (PARTITION BY player_name) AS ids_with_name, count(*) OVER (PARTITION BY player_id) AS names_of_id,
       count(DISTINCT game_id) AS games, min(game_date) AS first_date, max(game_date) AS last_date
FROM player_games
WHERE player_id IS NOT NULL AND player_name IS NOT NULL
GROUP BY player_id, player_name
QUALIFY ids_with_name > 1 OR names_of_id > 1
