SELECT game_id, team_id, player_name, candidates, if(candidates = 1, candidate, NULL) AS proposed_id
FROM (FROM player_games WHERE player_id IS NULL) unnamed, LATERAL (
    SELECT count(DISTINCT known.player_id) AS candidates, min(known.player_id) AS candidate
    FROM player_games known
    WHERE known.season_id = unnamed.season_id AND known.team_id = unnamed.team_id
      AND lower(trim(known.player_name, ' ')) = lower(trim(unnamed.player_name, ' '))
)
