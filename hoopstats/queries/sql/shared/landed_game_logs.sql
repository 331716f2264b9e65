-- The valid game-log records, typed like player_games.
SELECT entity, season, path, landed_at, position,
       record ->> 'GAME_ID' AS game_id,
       try_cast(record ->> 'GAME_DATE' AS DATE) AS game_date,
       record ->> 'SEASON_ID' AS season_id,
       season_type,
       try_cast(record ->> 'PLAYER_ID' AS BIGINT) AS player_id,
       record ->> 'PLAYER_NAME' AS player_name,
       try_cast(record ->> 'TEAM_ID' AS BIGINT) AS team_id,
       record ->> 'TEAM_ABBREVIATION' AS team_abbreviation,
       record ->> 'TEAM_NAME' AS team_name,
       record ->> 'MATCHUP' AS matchup,
       record ->> 'WL' AS wl,
       try_cast(record ->> 'MIN' AS BIGINT) AS min,
       try_cast(record ->> 'FGM' AS BIGINT) AS fgm,
       try_cast(record ->> 'FGA' AS BIGINT) AS fga,
       try_cast(record ->> 'FG_PCT' AS DOUBLE) AS fg_pct,
       try_cast(record ->> 'FG3M' AS BIGINT) AS fg3m,
       try_cast(record ->> 'FG3A' AS BIGINT) AS fg3a,
       try_cast(record ->> 'FG3_PCT' AS DOUBLE) AS fg3_pct,
       try_cast(record ->> 'FTM' AS BIGINT) AS ftm,
       try_cast(record ->> 'FTA' AS BIGINT) AS fta,
       try_cast(record ->> 'FT_PCT' AS DOUBLE) AS ft_pct,
       try_cast(record ->> 'OREB' AS BIGINT) AS oreb,
       try_cast(record ->> 'DREB' AS BIGINT) AS dreb,
       try_cast(record ->> 'REB' AS BIGINT) AS reb,
       try_cast(record ->> 'AST' AS BIGINT) AS ast,
       try_cast(record ->> 'STL' AS BIGINT) AS stl,
       try_cast(record ->> 'BLK' AS BIGINT) AS blk,
       try_cast(record ->> 'TOV' AS BIGINT) AS tov,
       try_cast(record ->> 'PF' AS BIGINT) AS pf,
       try_cast(record ->> 'PTS' AS BIGINT) AS pts,
       try_cast(record ->> 'PLUS_MINUS' AS BIGINT) AS plus_minus,
       try_cast(record ->> 'FANTASY_PTS' AS DOUBLE) AS fantasy_pts,
       try_cast(record ->> 'VIDEO_AVAILABLE' AS BOOLEAN) AS video_available
FROM {{valid_records}}
WHERE feed = 'game_log_files'
