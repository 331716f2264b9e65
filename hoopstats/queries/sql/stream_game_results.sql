SELECT DISTINCT game_id, game_date, h.team_id AS home_team_id, a.team_id AS away_team_id,
       h.pts AS home_pts, a.pts AS away_pts,
       CASE WHEN h.pts > a.pts THEN h.team_id WHEN a.pts > h.pts THEN a.team_id END AS winner_id
FROM team_games h JOIN team_games a USING (game_id, game_date)
WHERE h.matchup LIKE '% vs. %' AND a.matchup LIKE '% @ %' AND h.team_id <> a.team_id AND h.pts + a.pts IS NOT NULL
