-- Every distinct landing with its arrays, whether it is readable, and whether it is the current file.
WITH arrivals AS (
    SELECT DISTINCT 'game_log_files' AS feed, ['LeagueGameLog'] AS arrays, * FROM game_log_files
    UNION ALL SELECT DISTINCT 'detail_files', ['PlayerGameLogs'], * FROM detail_files
    UNION ALL SELECT DISTINCT 'box_score_files', ['PlayerStats', 'TeamStats'], * FROM box_score_files
    UNION ALL SELECT DISTINCT 'player_files', ['CommonAllPlayers'], * FROM player_files
), parsed AS (
    SELECT *, try_cast(body AS JSON) AS document FROM arrivals
), inspected AS (
    SELECT *, list_bool_and([
        json_type(document -> name) IS NOT DISTINCT FROM 'ARRAY'
        AND coalesce(list_bool_and([json_type(r) = 'OBJECT' FOR r IN json_extract(document -> name, '$[*]')]), true)
        FOR name IN arrays
    ]) AS readable
    FROM parsed
)
SELECT *,
       if(readable, list_sum([json_array_length(document -> name) FOR name IN arrays]), NULL)::BIGINT AS records,
       readable AND row_number() OVER (
           PARTITION BY feed, if(feed = 'box_score_files', regexp_extract(path, 'game_id=([^/]*)', 1), path)
           ORDER BY readable DESC, landed_at DESC, path DESC
       ) = 1 AS is_current
FROM inspected
