SELECT player_id, max(player_name) AS name, count(*) FILTER (min > 0) AS games,
       sum(pts)::BIGINT AS pts, sum(reb)::BIGINT AS reb, sum(ast)::BIGINT AS ast, max(game_date) AS last_date
FROM (SELECT DISTINCT * FROM player_games WHERE season_type = 'Regular Season' AND player_id IS NOT NULL)
GROUP BY ALL
