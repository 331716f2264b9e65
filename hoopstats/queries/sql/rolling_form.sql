SELECT player_id, game_id, game_date, pts,
       avg(pts) OVER (career ROWS 9 PRECEDING) AS pts_last10,
       coalesce(sum(min) OVER (
           PARTITION BY player_id ORDER BY game_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
       ), 0)::BIGINT AS min_last7,
       game_date - lag(game_date) OVER career AS rest_days
FROM {{player_lines}}
WHERE min > 0
WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_id)
