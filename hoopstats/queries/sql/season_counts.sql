SELECT season_year, count(*) AS row_count FROM player_detail GROUP BY ALL
