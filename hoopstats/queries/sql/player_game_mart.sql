WITH detail AS (
    SELECT game_id, player_id, max(pfd) AS pfd, max(blka) AS blka, max(min) AS detail_min
    FROM player_detail
    GROUP BY ALL
), box AS (
    SELECT game_id, player_id, max(usg_pct) AS usg_pct, max(net_rating) AS net_rating, max(poss) AS poss,
           max(if(regexp_full_match(min, '\d{1,3}(\.0+)?:\d\d'),
                  regexp_extract(min, '^\d+')::BIGINT * 60 + right(min, 2)::BIGINT, NULL)) AS box_seconds
    FROM player_advanced
    GROUP BY ALL
), register AS (
    SELECT person_id AS player_id, max(display_first_last) AS register_name FROM players GROUP BY ALL
)
SELECT game_id, player_id, game_date, season_id, team_id, min, pts, pfd, blka, detail_min, usg_pct, net_rating, poss,
       box_seconds, register_name
FROM {{player_lines}}
LEFT JOIN detail USING (game_id, player_id)
LEFT JOIN box USING (game_id, player_id)
LEFT JOIN register USING (player_id)
