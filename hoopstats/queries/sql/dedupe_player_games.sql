SELECT game_id, player_id, game_date, pts, min, (sum(n) OVER same)::BIGINT AS copies, count(*) OVER same AS versions
FROM (SELECT *, count(*) AS n FROM player_games WHERE player_id IS NOT NULL GROUP BY ALL)
WINDOW same AS (PARTITION BY game_id, player_id)
QUALIFY row_number() OVER (same ORDER BY game_date DESC, pts DESC NULLS LAST, min DESC NULLS LAST) = 1
