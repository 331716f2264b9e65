SELECT table_name, column_name, game_id, game_date FROM {{null_tests}} WHERE lacking
