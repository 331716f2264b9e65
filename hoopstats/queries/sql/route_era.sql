SELECT table_name,
       if(game_date < if(table_name LIKE '%games', DATE '2000-10-01', DATE '2000-01-01'), 'B2000', 'A2000') AS era,
       count(*) AS row_count, count(DISTINCT game_id) AS games,
       min(game_date) AS first_date, max(game_date) AS last_date
FROM {{fact_keys}}
GROUP BY ALL
