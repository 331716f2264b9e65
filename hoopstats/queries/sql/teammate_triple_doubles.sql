SELECT game_date, season_type, matchup, team_abbreviation, player_name, pts, ast, reb, blk, stl, min
FROM (SELECT *, pts >= 20 AND reb >= 10 AND ast >= 10 AS feat FROM player_games WHERE team_id IS NOT NULL)
WINDOW side AS (PARTITION BY game_id, team_id)
QUALIFY feat AND count(*) FILTER (feat) OVER side >= 2 AND game_date = max(game_date) OVER side
