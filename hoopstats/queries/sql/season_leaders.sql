WITH totals AS (
    SELECT season_id, player_id, max(player_name) AS name,
           sum(COLUMNS(['pts', 'ast', 'reb', 'stl', 'blk', 'fg3m', 'min']))::BIGINT
    FROM player_games
    WHERE season_id IS NOT NULL AND player_id IS NOT NULL
    GROUP BY season_id, player_id
)
SELECT season_id, stat, player_id, name, total, rank() OVER (PARTITION BY season_id, stat ORDER BY total DESC) AS rank
FROM totals UNPIVOT (total FOR stat IN (pts, ast, reb, stl, blk, fg3m, min))
WHERE total > 0
QUALIFY rank <= 10
