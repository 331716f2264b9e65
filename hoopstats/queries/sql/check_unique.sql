SELECT table_name, game_id, member_id, count(*) AS row_count
FROM (FROM {{fact_keys}} UNION ALL BY NAME SELECT 'players' AS table_name, person_id AS member_id FROM players)
WHERE member_id IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
