SELECT game_id, team_id,
       CASE WHEN bool_and(entity = 'team') THEN 'no_players'
            WHEN bool_and(entity = 'player') THEN 'no_team' ELSE 'differs' END AS problem,
       max(pts) FILTER (entity = 'team') AS team_pts,
       (sum(pts) FILTER (entity = 'player'))::BIGINT AS player_pts,
       count(*) FILTER (entity = 'player') AS player_rows
FROM {{stored_game_logs}}
WHERE team_id IS NOT NULL
GROUP BY game_id, team_id
HAVING problem <> 'differs' OR team_pts IS DISTINCT FROM player_pts
