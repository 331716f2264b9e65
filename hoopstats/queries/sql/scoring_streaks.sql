WITH numbered AS (
    SELECT *, row_number() OVER career AS n, count(*) OVER (PARTITION BY player_id) AS lines,
           count(*) FILTER (coalesce(pts, 0) < 20) OVER career AS misses
    FROM {{player_lines}}
    WHERE min > 0
    WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_id)
)
SELECT player_id, arg_min(game_id, n) AS first_game_id, min(game_date) AS first_date, max(game_date) AS last_date,
       count(*) AS games, sum(pts)::BIGINT AS pts, bool_or(n = lines) AS ongoing
FROM numbered
WHERE pts >= 20
GROUP BY player_id, misses
HAVING games >= 5
