SELECT 'all' AS scope, person_id, to_year FROM players
UNION ALL
SELECT 'active', person_id, to_year FROM players WHERE to_year = '2024'
