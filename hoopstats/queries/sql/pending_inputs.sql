WITH expected AS (
    SELECT feed, printf('%d-%02d', y, (y + 1) % 100) AS season, entity, season_type,
           concat(feed, '/season=', season, '/player_or_team_abbreviation=' || entity,
                  '/season_type=', season_type) IN (
               SELECT parse_dirpath(path) FROM game_log_files UNION SELECT parse_dirpath(path) FROM detail_files
           ) AS landed
    FROM range(1946, 2025) years(y),
         (VALUES ('game_logs', 'P'), ('game_logs', 'T'), ('detail', NULL)) feeds(feed, entity),
         (VALUES ('regular'), ('playoffs')) types(season_type)
)
SELECT feed, season, entity, season_type, if(landed, 'current', 'missing') AS reason
FROM expected
WHERE NOT landed OR (feed = 'detail' AND season = '2024-25')
