SELECT if(season_id ~ '\d{5}', season_id[2:] || '-' || right((season_id::INT + 1)::VARCHAR, 2), NULL) AS season,
       max(player_name) AS name, sum(fga)::BIGINT AS total_fga, count(*) FILTER (min > 0) AS games
FROM {{finals_rows}}
GROUP BY player_id, season_id
HAVING total_fga >= 150
