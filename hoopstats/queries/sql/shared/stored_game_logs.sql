-- Both game logs as one table.
SELECT 'player' AS entity, * FROM player_games UNION ALL BY NAME SELECT 'team' AS entity, * FROM team_games
