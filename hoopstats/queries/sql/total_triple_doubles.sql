WITH feats AS (
    SELECT player_id AS id, max(player_name) AS name, count(*) AS triple_double_count
    FROM player_games
    WHERE season_type = 'Regular Season' AND pts >= 10 AND reb >= 10 AND ast >= 10
    GROUP BY ALL
)
SELECT rank() OVER (ORDER BY triple_double_count DESC) AS rank, * FROM feats
