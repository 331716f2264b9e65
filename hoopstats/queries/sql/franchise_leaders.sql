WITH totals AS (
    SELECT team_id, player_id, max(player_name) AS name, sum(pts)::BIGINT AS total,
           count(DISTINCT game_id) FILTER (min > 0) AS games
    FROM player_games
    WHERE season_type = 'Regular Season' AND team_id IS NOT NULL AND player_id IS NOT NULL AND pts IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY team_id ORDER BY total DESC) AS rank,
       total / nullif(sum(total) OVER (PARTITION BY team_id), 0) AS share
FROM totals
QUALIFY rank <= 10
