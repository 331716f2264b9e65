SELECT game_date,
       count(*) FILTER (table_name = 'player_games') AS player_games_rows,
       count(*) FILTER (table_name = 'team_games') AS team_games_rows,
       count(*) FILTER (table_name = 'player_detail') AS player_detail_rows,
       count(*) FILTER (table_name = 'player_advanced') AS player_advanced_rows,
       count(*) FILTER (table_name = 'team_advanced') AS team_advanced_rows
FROM {{fact_keys}}
GROUP BY ALL
