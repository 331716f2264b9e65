-- Both box-score tables as one table.
SELECT 'player' AS entity, * FROM player_advanced UNION ALL BY NAME SELECT 'team' AS entity, * FROM team_advanced
