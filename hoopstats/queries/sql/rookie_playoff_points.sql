WITH careers AS (
    SELECT *, min(season_id) FILTER (season_type = 'Regular Season') OVER (PARTITION BY player_id) AS debut
    FROM player_games
    WHERE player_id IS NOT NULL
)
SELECT if(season_id ~ '\d{5}', season_id[2:] || '-' || right((season_id::INT + 1)::VARCHAR, 2), NULL) AS season,
       max(player_name) AS player_name, sum(pts)::BIGINT AS total, count(*) FILTER (min > 0) AS game
FROM careers
WHERE season_type = 'Playoffs' AND season_id = '4' || debut[2:] AND season_id >= '42000'
GROUP BY player_id, season_id
HAVING total >= 85
