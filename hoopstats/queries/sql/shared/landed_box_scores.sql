-- The valid box-score records of known games since October 1996, with their game's date.
SELECT entity, game_date,
       record ->> 'GAME_ID' AS game_id,
       try_cast(record ->> 'TEAM_ID' AS BIGINT) AS team_id,
       try_cast(record ->> 'PLAYER_ID' AS BIGINT) AS player_id,
       record ->> 'MIN' AS min,
       try_cast(record ->> 'POSS' AS BIGINT) AS poss,
       try_cast(record ->> 'OFF_RATING' AS DOUBLE) AS off_rating,
       try_cast(record ->> 'DEF_RATING' AS DOUBLE) AS def_rating,
       try_cast(record ->> 'NET_RATING' AS DOUBLE) AS net_rating,
       try_cast(record ->> 'USG_PCT' AS DOUBLE) AS usg_pct,
       try_cast(record ->> 'PIE' AS DOUBLE) AS pie,
       record ->> 'COMMENT' AS comment
FROM {{valid_records}}
JOIN (SELECT game_id AS known_id, min(game_date) AS game_date FROM team_games GROUP BY ALL)
    ON known_id = regexp_extract(path, 'game_id=([^/]*)', 1)
WHERE feed = 'box_score_files' AND game_date >= DATE '1996-10-01'
