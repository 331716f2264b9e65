SELECT player_name, count(*) FILTER (pts >= 25 AND fg_pct >= 0.5) AS games
FROM player_games
WHERE season_type = 'Playoffs'
GROUP BY ALL
ORDER BY games DESC, player_name NULLS LAST
LIMIT 20
