SELECT max(player_name) AS name, round(100 * sum(pts) / nullif(count(*) FILTER (min > 0), 0)) / 100 AS ppg
FROM {{finals_rows}}
WHERE team_abbreviation = 'BOS'
GROUP BY player_id
ORDER BY ppg DESC NULLS LAST, player_id NULLS LAST
LIMIT 15
