SELECT entity, game_date, game_id, team_id, player_id, min, poss, net_rating FROM {{landed_box_scores}}
