-- Both sides of every game that has an unambiguous result.
WITH sides AS (
    SELECT *
    FROM (SELECT DISTINCT game_id, game_date, season_id, season_type, team_id, pts FROM team_games)
    WHERE season_id IS NOT NULL AND team_id IS NOT NULL AND pts IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY game_id) = 2
)
SELECT own.*, other.team_id AS opponent_id, other.pts AS opponent_pts
FROM sides own JOIN sides other USING (game_id, game_date, season_id, season_type)
WHERE own.team_id <> other.team_id AND own.pts <> other.pts
