WITH offered AS (
    SELECT true AS is_staged, * FROM {{landed_box_scores}}
    UNION ALL BY NAME
    SELECT false AS is_staged, * FROM {{stored_box_scores}}
)
SELECT entity, if(year(game_date) < 2000, 'B2000', 'A2000') AS era, game_date, game_id, team_id, player_id, min, poss,
       off_rating, def_rating, usg_pct, pie
FROM offered
WINDOW same_day AS (PARTITION BY entity, game_date)
QUALIFY is_staged = (
    count(*) FILTER (is_staged) OVER same_day NOT IN (0, count(*) FILTER (NOT is_staged) OVER same_day)
)
