SELECT max(player_name) AS player_name, sum(fg3m)::BIGINT AS total_fg3m,
       count(*) FILTER (min <> 0) AS total_games_played, sum(min)::BIGINT AS total_minutes_played
FROM player_games
WHERE season_type = 'Regular Season'
GROUP BY player_id
ORDER BY total_fg3m DESC NULLS LAST, player_id NULLS LAST
LIMIT 20
