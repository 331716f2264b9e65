-- Every record of every readable landing, with the table that it loads.
WITH arrays AS (
    SELECT feed, path, landed_at, is_current, document, unnest(arrays) AS array_key FROM {{landings}} WHERE readable
), listed AS (
    SELECT * EXCLUDE (document), json_extract(document -> array_key, '$[*]') AS items FROM arrays
)
SELECT * EXCLUDE (items),
       if(array_key = 'TeamStats' OR path LIKE '%abbreviation=T/%', 'team', 'player') AS entity,
       CASE feed WHEN 'game_log_files' THEN entity || '_games' WHEN 'box_score_files' THEN entity || '_advanced'
                 WHEN 'detail_files' THEN 'player_detail' ELSE 'players' END AS target,
       nullif(regexp_extract(path, '/season=([^/]*)', 1), '') AS season,
       if(path LIKE '%/season_type=regular/%', 'Regular Season', 'Playoffs') AS season_type,
       unnest(range(len(items))) AS position,
       unnest(items) AS record
FROM listed
