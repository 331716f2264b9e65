WITH daily_best AS (
    SELECT season_type, stat, game_date, record, player_id, game_id
    FROM player_games UNPIVOT (record FOR stat IN (pts, reb, ast, fg3m))
    WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season_type, stat, game_date ORDER BY record DESC, player_id, game_id) = 1
), compared AS (
    SELECT *, max(record) OVER (
        PARTITION BY season_type, stat ORDER BY game_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_record
    FROM daily_best
)
SELECT *, lead(game_date) OVER (PARTITION BY season_type, stat ORDER BY game_date) - game_date AS days_held
FROM compared
WHERE previous_record IS NULL OR record > previous_record
