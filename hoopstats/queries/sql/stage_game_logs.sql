SELECT season, upper(entity[1]) AS entity, season_type, count(*) AS records,
       count(DISTINCT record ->> 'GAME_ID') AS games,
       sum(len(json_keys(record)) - list_count(json_extract_string(record, '$.*')))::BIGINT AS null_fields
FROM {{records}}
WHERE is_current AND feed = 'game_log_files'
GROUP BY ALL
