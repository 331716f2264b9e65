SELECT entity, game_date, coalesce(was.n, 0) AS rows_before, coalesce(now.n, 0) AS rows_after,
       was.pts::BIGINT AS pts_before, now.pts::BIGINT AS pts_after
FROM (
    SELECT unnest(['player', 'team']) AS entity, moment::DATE AS game_date
    FROM generate_series(DATE '2024-10-28', DATE '2025-03-01', INTERVAL 1 DAY) days(moment)
)
LEFT JOIN (SELECT entity, game_date, count(*) AS n, sum(pts) AS pts FROM {{stored_game_logs}} GROUP BY ALL) was
    USING (entity, game_date)
LEFT JOIN (SELECT entity, game_date, count(*) AS n, sum(pts) AS pts FROM {{caught_up_game_logs}} GROUP BY ALL) now
    USING (entity, game_date)
