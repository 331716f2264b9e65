WITH tests(test, table_name, columns) AS (VALUES
    ('unique', 'player_games', ['game_id, player_id']),
    ('unique', 'team_games', ['game_id, team_id']),
    ('unique', 'player_detail', ['game_id, player_id']),
    ('unique', 'player_advanced', ['game_id, player_id']),
    ('unique', 'team_advanced', ['game_id, team_id']),
    ('unique', 'players', ['person_id']),
    ('not_null', 'player_games', ['season_id', 'team_id', 'team_abbreviation', 'matchup', 'player_id', 'player_name']),
    ('not_null', 'team_games', ['season_id', 'team_id', 'team_abbreviation', 'matchup'])
), repeated AS (
    SELECT table_name
    FROM (FROM {{fact_keys}} UNION ALL BY NAME SELECT 'players' AS table_name, person_id AS member_id FROM players)
    GROUP BY table_name, game_id, member_id
    HAVING count(member_id) > 1
), counted AS (
    SELECT t.*, if(
        test = 'unique',
        (SELECT count(*) FROM repeated WHERE table_name = t.table_name),
        (SELECT count(*) FROM {{null_tests}}
         WHERE lacking AND table_name = t.table_name AND column_name = t.column_name)
    ) AS failures
    FROM (SELECT test, table_name, unnest(columns) AS column_name FROM tests) t
)
SELECT *, failures = 0 AS passed FROM counted
