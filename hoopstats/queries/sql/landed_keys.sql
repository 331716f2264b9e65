SELECT feed, path,
       nullif(regexp_extract(path, '/season=([^/]*)', 1), '') AS season,
       nullif(regexp_extract(path, '/player_or_team_abbreviation=([^/]*)', 1), '') AS entity,
       nullif(regexp_extract(path, '/season_type=([^/]*)', 1), '') AS season_type,
       try_cast(regexp_extract(path, '/game_date=([^/]*)', 1) AS DATE) AS game_date,
       nullif(regexp_extract(path, '/game_id=([^/]*)', 1), '') AS game_id,
       count(*) AS landings, max(landed_at) AS last_landed_at
FROM {{landings}}
WHERE feed <> 'player_files'
GROUP BY feed, path
