-- The valid detail records, typed like player_detail.
SELECT record ->> 'GAME_ID' AS game_id,
       try_cast(split_part(record ->> 'GAME_DATE', 'T', 1) AS DATE) AS game_date,
       record ->> 'GAME_DATE' AS game_ts,
       record ->> 'SEASON_YEAR' AS season_year,
       record ->> 'SEASON_ID' AS season_id,
       season_type,
       try_cast(record ->> 'PLAYER_ID' AS BIGINT) AS player_id,
       record ->> 'PLAYER_NAME' AS player_name,
       try_cast(record ->> 'TEAM_ID' AS BIGINT) AS team_id,
       record ->> 'TEAM_ABBREVIATION' AS team_abbreviation,
       record ->> 'TEAM_NAME' AS team_name,
       record ->> 'MATCHUP' AS matchup,
       record ->> 'WL' AS wl,
       try_cast(record ->> 'MIN' AS DOUBLE) AS min,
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
       record ->> 'NICKNAME' AS nickname,
       record ->> 'MIN_SEC' AS min_sec,
       try_cast(record ->> 'BLKA' AS BIGINT) AS blka,
       try_cast(record ->> 'PFD' AS BIGINT) AS pfd,
       try_cast(record ->> 'LEAGUE_FANTASY_PTS' AS DOUBLE) AS league_fantasy_pts,
       try_cast(record ->> 'ALT_FANTASY_PTS' AS DOUBLE) AS alt_fantasy_pts,
       try_cast(record ->> 'DD2' AS BIGINT) AS dd2,
       try_cast(record ->> 'TD3' AS BIGINT) AS td3,
       try_cast(record ->> 'AVAILABLE_FLAG' AS BIGINT) AS available_flag,
       try_cast(record ->> 'VIDEO_AVAILABLE' AS BIGINT) AS video_available,
       try_cast(record ->> 'GP_RANK' AS BIGINT) AS gp_rank,
       try_cast(record ->> 'W_RANK' AS BIGINT) AS w_rank,
       try_cast(record ->> 'L_RANK' AS BIGINT) AS l_rank,
       try_cast(record ->> 'W_PCT_RANK' AS BIGINT) AS w_pct_rank,
       try_cast(record ->> 'MIN_RANK' AS BIGINT) AS min_rank,
       try_cast(record ->> 'FGM_RANK' AS BIGINT) AS fgm_rank,
       try_cast(record ->> 'FGA_RANK' AS BIGINT) AS fga_rank,
       try_cast(record ->> 'FG_PCT_RANK' AS BIGINT) AS fg_pct_rank,
       try_cast(record ->> 'FG3M_RANK' AS BIGINT) AS fg3m_rank,
       try_cast(record ->> 'FG3A_RANK' AS BIGINT) AS fg3a_rank,
       try_cast(record ->> 'FG3_PCT_RANK' AS BIGINT) AS fg3_pct_rank,
       try_cast(record ->> 'FTM_RANK' AS BIGINT) AS ftm_rank,
       try_cast(record ->> 'FTA_RANK' AS BIGINT) AS fta_rank,
       try_cast(record ->> 'FT_PCT_RANK' AS BIGINT) AS ft_pct_rank,
       try_cast(record ->> 'OREB_RANK' AS BIGINT) AS oreb_rank,
       try_cast(record ->> 'DREB_RANK' AS BIGINT) AS dreb_rank,
       try_cast(record ->> 'REB_RANK' AS BIGINT) AS reb_rank,
       try_cast(record ->> 'AST_RANK' AS BIGINT) AS ast_rank,
       try_cast(record ->> 'TOV_RANK' AS BIGINT) AS tov_rank,
       try_cast(record ->> 'STL_RANK' AS BIGINT) AS stl_rank,
       try_cast(record ->> 'BLK_RANK' AS BIGINT) AS blk_rank,
       try_cast(record ->> 'BLKA_RANK' AS BIGINT) AS blka_rank,
       try_cast(record ->> 'PF_RANK' AS BIGINT) AS pf_rank,
       try_cast(record ->> 'PFD_RANK' AS BIGINT) AS pfd_rank,
       try_cast(record ->> 'PTS_RANK' AS BIGINT) AS pts_rank,
       try_cast(record ->> 'PLUS_MINUS_RANK' AS BIGINT) AS plus_minus_rank,
       try_cast(record ->> 'LEAGUE_FANTASY_PTS_RANK' AS BIGINT) AS league_fantasy_pts_rank,
       try_cast(record ->> 'DD2_RANK' AS BIGINT) AS dd2_rank,
       try_cast(record ->> 'TD3_RANK' AS BIGINT) AS td3_rank,
       try_cast(record ->> 'ALT_FANTASY_PTS_RANK' AS BIGINT) AS alt_fantasy_pts_rank
FROM {{valid_records}}
WHERE feed = 'detail_files'
