SELECT entity, season_id, season_type, count(*) AS row_count, sum(pts)::BIGINT AS pts
FROM (
    SELECT entity, season_id, season_type, pts FROM {{stored_game_logs}}
    UNION ALL
    SELECT entity, season_id, regexp_extract(path, 'season_type=(\w+)', 1), pts FROM {{landed_game_logs}}
)
GROUP BY ALL
