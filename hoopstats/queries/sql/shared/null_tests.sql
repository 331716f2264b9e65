-- Every game-log row once per column that must not be null, and whether it is.
SELECT entity || '_games' AS table_name, column_name, game_id, game_date, lacking
FROM (
    SELECT entity, game_id, game_date,
           COLUMNS(['season_id', 'team_id', 'team_abbreviation', 'matchup', 'player_id', 'player_name']) IS NULL
    FROM {{stored_game_logs}}
) UNPIVOT (lacking FOR column_name IN (season_id, team_id, team_abbreviation, matchup, player_id, player_name))
WHERE entity = 'player' OR column_name NOT LIKE 'player%'
