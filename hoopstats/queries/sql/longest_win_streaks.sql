WITH results AS (
    SELECT DISTINCT team_id, game_date, game_id, wl
    FROM team_games
    WHERE season_type = 'Regular Season' AND team_id IS NOT NULL AND wl IN ('W', 'L')
), numbered AS (
    SELECT *, row_number() OVER history AS n, count(*) FILTER (wl = 'L') OVER history AS losses
    FROM results
    WINDOW history AS (PARTITION BY team_id ORDER BY game_date, game_id, wl)
)
SELECT team_id, count(*) AS wins, min(game_date) AS first_date, arg_min(game_id, n) AS first_game_id,
       max(game_date) AS last_date, arg_max(game_id, n) AS last_game_id
FROM numbered
WHERE wl = 'W'
GROUP BY team_id, losses
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY count(*) DESC, losses) = 1
