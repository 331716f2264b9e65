SELECT player_id, max(player_name) AS name, count(*) FILTER (fg3m >= 5) AS total_fg3m_over_5_time_games
FROM player_games
WHERE season_type IN ('Regular Season', 'Playoffs')
GROUP BY ALL
