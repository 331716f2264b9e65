WITH entries AS (
    SELECT DISTINCT player_id, game_date, game_id, team_id
    FROM player_games
    WHERE player_id IS NOT NULL AND team_id IS NOT NULL
), marked AS (
    SELECT *, team_id IS DISTINCT FROM lag(team_id) OVER (PARTITION BY player_id ORDER BY game_date, game_id, team_id)
              AS moved
    FROM entries
), numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY player_id ORDER BY game_date, game_id, team_id) AS stint
    FROM marked
)
SELECT player_id, stint, team_id, min(game_date) AS first_date, max(game_date) AS last_date, count(*) AS games
FROM numbered
GROUP BY ALL
