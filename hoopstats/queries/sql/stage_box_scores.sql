SELECT entity, game_date, game_id, team_id, player_id, min, comment, poss FROM {{landed_box_scores}}
