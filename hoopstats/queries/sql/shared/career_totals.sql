-- Every player's regular-season total and rank in each leaderboard statistic.
WITH totals AS (
    SELECT player_id AS id, max(player_name) AS name,
           sum(COLUMNS(['pts', 'ast', 'reb', 'stl', 'blk', 'fg3m', 'min']))::BIGINT
    FROM player_games
    WHERE season_type = 'Regular Season'
    GROUP BY player_id
)
SELECT stat, rank() OVER (PARTITION BY stat ORDER BY total DESC NULLS LAST) AS rank, id, name, total
FROM totals UNPIVOT INCLUDE NULLS (total FOR stat IN (pts, ast, reb, stl, blk, fg3m, min))
