SELECT entity, game_date, coalesce(records, 0) AS staged, loaded,
       CASE WHEN records IS NULL OR records = loaded THEN 'skip'
            WHEN loaded IS NULL THEN 'create' ELSE 'replace' END AS action
FROM (SELECT DISTINCT unnest(['player', 'team']) AS entity, game_date FROM team_games)
LEFT JOIN (SELECT entity, game_date, count(*) AS records FROM {{landed_box_scores}} GROUP BY ALL)
    USING (entity, game_date)
LEFT JOIN (SELECT entity, game_date, count(*) AS loaded FROM {{stored_box_scores}} GROUP BY ALL)
    USING (entity, game_date)
