WITH landed AS MATERIALIZED (
    SELECT * EXCLUDE (entity, season, path, landed_at, position) FROM {{landed_game_logs}} WHERE entity = 'player'
), loaded AS (
    SELECT * FROM player_games WHERE game_date IN (SELECT game_date FROM landed)
), differing AS (
    SELECT DISTINCT game_id, player_id
    FROM ((FROM landed EXCEPT FROM loaded) UNION ALL (FROM loaded EXCEPT FROM landed))
    WHERE player_id IS NOT NULL
)
SELECT game_id, player_id,
       CASE WHEN was.n IS NULL THEN 'added' WHEN now.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(now.n, 0) AS landed_rows, coalesce(was.n, 0) AS loaded_rows
FROM differing
LEFT JOIN (SELECT game_id, player_id, count(*) AS n FROM landed GROUP BY ALL) now USING (game_id, player_id)
LEFT JOIN (SELECT game_id, player_id, count(*) AS n FROM loaded GROUP BY ALL) was USING (game_id, player_id)
