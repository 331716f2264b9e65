SELECT season_id, count(*) AS appearances,
       count(*) FILTER (game_id || ' ' || player_id IN (SELECT game_id || ' ' || player_id FROM player_detail))
           AS with_detail,
       count(*) FILTER (game_id || ' ' || player_id IN (SELECT game_id || ' ' || player_id FROM player_advanced))
           AS with_advanced,
       count(*) FILTER (player_id IN (SELECT person_id FROM players)) AS with_register
FROM {{player_lines}}
GROUP BY season_id
