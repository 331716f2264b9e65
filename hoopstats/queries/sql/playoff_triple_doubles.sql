SELECT player_name AS name,
       count(*) FILTER (pts >= 10 AND reb >= 10 AND ast >= 10) AS triple_double,
       count(*) FILTER (min > 0) AS games
FROM player_games
WHERE season_type = 'Playoffs'
GROUP BY ALL
HAVING triple_double >= 10
