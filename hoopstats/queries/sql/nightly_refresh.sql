SELECT now.*, was.total AS previous_total, was.rank AS previous_rank
FROM (
    SELECT player_id AS id, max(player_name) AS name, sum(pts)::BIGINT AS total,
           rank() OVER (ORDER BY sum(pts) DESC NULLS LAST) AS rank
    FROM {{caught_up_game_logs}}
    WHERE entity = 'player' AND season_type = 'Regular Season'
    GROUP BY player_id
) now
LEFT JOIN (FROM {{career_totals}} WHERE stat = 'pts') was ON now.id IS NOT DISTINCT FROM was.id
