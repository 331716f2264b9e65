SELECT player_id, max(player_name) AS player_name, sum(fg3m)::BIGINT AS total_fg3m
FROM {{finals_rows}}
WHERE team_abbreviation = 'BOS'
GROUP BY ALL
