WITH paths AS (
    SELECT if(feed = 'player_files', 'players', if(path LIKE '%abbreviation=T/%', 'team_games', 'player_games'))
               AS table_name,
           if(feed = 'player_files', 'all', regexp_extract(path, '/season=([^/]*)', 1)) AS season,
           path, bool_or(readable) AS usable
    FROM {{landings}} WHERE feed IN ('game_log_files', 'player_files') GROUP BY ALL
), landed AS MATERIALIZED (
    SELECT table_name, paths.season, record ->> 'GAME_ID' AS game_id, record ->> 'SEASON_ID' AS season_id
    FROM {{valid_records}} JOIN paths USING (path)
), snapshots AS MATERIALIZED (
    SELECT *, if(broken_paths > 0, 'broken', if(games IS NULL, 'empty', 'loaded')) AS verdict
    FROM (SELECT table_name, season, count(*) FILTER (NOT usable) AS broken_paths FROM paths GROUP BY ALL)
    LEFT JOIN (SELECT table_name, season, list(DISTINCT game_id) AS games FROM landed GROUP BY ALL)
        USING (table_name, season)
), candidates AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT entity || '_games' AS table_name, game_id, season_id, true AS was_stored FROM {{stored_game_logs}}
        UNION ALL SELECT 'players', NULL, NULL, true FROM players
        UNION ALL SELECT table_name, game_id, season_id, false
        FROM landed JOIN snapshots USING (table_name, season) WHERE verdict = 'loaded'
    )
), covered AS (
    SELECT table_name, season, was_stored, bool_or(verdict = 'loaded') OVER (PARTITION BY id) AS is_outdated
    FROM candidates JOIN snapshots USING (table_name)
    WHERE table_name = 'players' OR list_contains(games, game_id) OR season_id IN ('2' || season[:4], '4' || season[:4])
)
SELECT table_name, season, verdict, broken_paths,
       count(*) FILTER (was_stored) AS rows_before,
       count(*) FILTER (NOT (was_stored AND is_outdated)) AS rows_after
FROM snapshots LEFT JOIN covered USING (table_name, season)
GROUP BY ALL
