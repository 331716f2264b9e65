SELECT season_id, max(game_date) AS final_game_date FROM team_games WHERE season_type = 'Playoffs' GROUP BY ALL
