-- Both game logs once the days of the daily schedule have been replaced.
SELECT * FROM {{stored_game_logs}} WHERE game_date NOT BETWEEN '2024-10-28' AND '2025-03-01'
UNION ALL BY NAME
SELECT * FROM {{landed_game_logs}} WHERE season = '2024-25' AND game_date BETWEEN '2024-10-28' AND '2025-03-01'
