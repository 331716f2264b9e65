-- The detail sync's decision for each day of the player log.
SELECT game_date, anchor, coalesce(records, 0) AS staged, loaded,
       if(loaded = anchor OR loaded = staged, 'skip', 'reload') AS action
FROM (SELECT game_date, count(*) AS anchor FROM player_games GROUP BY ALL)
LEFT JOIN (SELECT game_date, count(*) AS records FROM {{landed_detail}} GROUP BY ALL) USING (game_date)
LEFT JOIN (SELECT game_date, count(*) AS loaded FROM player_detail GROUP BY ALL) USING (game_date)
