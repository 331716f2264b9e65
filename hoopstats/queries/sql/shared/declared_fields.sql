-- The fields that each table's records may have, taken from the table's columns.
WITH described AS (
    SELECT 'player_games' AS target, ['game_id', 'game_date'] AS needs, * FROM (DESCRIBE player_games)
    UNION ALL SELECT 'team_games', ['game_id', 'game_date'], * FROM (DESCRIBE team_games)
    UNION ALL SELECT 'player_detail',
                     ['game_id', 'game_date', 'player_id', 'player_name', 'team_id', 'team_abbreviation'], *
              FROM (DESCRIBE player_detail)
    UNION ALL SELECT 'player_advanced', ['game_id', 'player_id'], * FROM (DESCRIBE player_advanced)
    UNION ALL SELECT 'team_advanced', ['game_id', 'team_id'], * FROM (DESCRIBE team_advanced)
    UNION ALL SELECT 'players', ['person_id'], * FROM (DESCRIBE players)
)
SELECT target, upper(column_name) AS field, column_type, list_contains(needs, column_name) AS required
FROM described
WHERE column_name NOT IN ('season_type', 'game_ts') AND NOT (column_name = 'game_date' AND target LIKE '%advanced')
