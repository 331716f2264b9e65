SELECT try_cast(record ->> 'PERSON_ID' AS BIGINT) AS person_id,
       record ->> 'DISPLAY_FIRST_LAST' AS display_first_last,
       record ->> 'DISPLAY_LAST_COMMA_FIRST' AS display_last_comma_first,
       record ->> 'FROM_YEAR' AS from_year,
       record ->> 'TO_YEAR' AS to_year,
       try_cast(record ->> 'ROSTERSTATUS' AS BIGINT) AS rosterstatus,
       record ->> 'GAMES_PLAYED_FLAG' AS games_played_flag,
       record ->> 'OTHERLEAGUE_EXPERIENCE_CH' AS otherleague_experience_ch,
       record ->> 'PLAYERCODE' AS playercode,
       record ->> 'PLAYER_SLUG' AS player_slug,
       try_cast(record ->> 'TEAM_ID' AS BIGINT) AS team_id,
       record ->> 'TEAM_ABBREVIATION' AS team_abbreviation,
       record ->> 'TEAM_CITY' AS team_city,
       record ->> 'TEAM_NAME' AS team_name,
       record ->> 'TEAM_CODE' AS team_code,
       record ->> 'TEAM_SLUG' AS team_slug
FROM {{valid_records}}
WHERE feed = 'player_files'
