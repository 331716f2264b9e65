SELECT player_name, count(*) FILTER (pts >= 2000) AS total_2000_cnt
FROM (
    SELECT player_name, season_id, sum(pts) AS pts FROM player_games WHERE season_type = 'Regular Season' GROUP BY ALL
)
GROUP BY ALL
ORDER BY total_2000_cnt DESC, player_name NULLS LAST
LIMIT 20
