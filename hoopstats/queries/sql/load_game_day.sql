SELECT entity, game_date, count(*) AS row_count, count(DISTINCT game_id) AS games,
       sum(pts)::BIGINT AS pts, sum(reb)::BIGINT AS reb, sum(ast)::BIGINT AS ast
FROM (
    SELECT * FROM {{stored_game_logs}} WHERE game_date <> '2024-10-28'
    UNION ALL BY NAME
    SELECT * FROM {{landed_game_logs}} WHERE season = '2024-25' AND game_date = '2024-10-28'
)
GROUP BY ALL
