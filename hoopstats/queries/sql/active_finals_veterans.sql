SELECT DISTINCT name, games
FROM (SELECT max(player_name) AS name, count(*) FILTER (min > 0) AS games FROM {{finals_rows}} GROUP BY player_id)
WHERE games >= 10 AND name IN (SELECT player_name FROM player_games WHERE season_id = '22024' AND player_id IS NOT NULL)
