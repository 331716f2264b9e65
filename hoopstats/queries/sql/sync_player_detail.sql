WITH reloaded AS MATERIALIZED (SELECT game_date FROM {{detail_plan}} WHERE action = 'reload' AND staged > 0)
SELECT *, if(year(game_date) < 2000, 'B2000', 'A2000') AS era
FROM (
    FROM player_detail ANTI JOIN reloaded USING (game_date)
    UNION ALL
    FROM {{landed_detail}} SEMI JOIN reloaded USING (game_date)
)
