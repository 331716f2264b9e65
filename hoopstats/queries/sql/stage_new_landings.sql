WITH runs (run, cutoff) AS (
    VALUES (1, TIMESTAMPTZ '2024-10-18 00:00:00+00'), (2, TIMESTAMPTZ '2025-01-01 00:00:00+00'),
           (3, TIMESTAMPTZ 'infinity'), (4, TIMESTAMPTZ 'infinity')
), sizes AS (
    SELECT path, landed_at, count(*) AS valid FROM {{checked_records}} WHERE errors IS NULL GROUP BY ALL
), current_files AS (
    SELECT run, feed, path, landed_at, coalesce(valid, 0) AS valid,
           if(feed = 'box_score_files', regexp_extract(path, 'game_id=([^/]*)', 1), path) AS file_id
    FROM {{landings}} LEFT JOIN sizes USING (path, landed_at) JOIN runs ON landed_at < cutoff
    WHERE readable
    QUALIFY row_number() OVER (PARTITION BY run, feed, file_id ORDER BY landed_at DESC, path DESC) = 1
), compared AS (
    SELECT *, path = lag(path) OVER by_run AND landed_at = lag(landed_at) OVER by_run AS is_same
    FROM current_files WINDOW by_run AS (PARTITION BY feed, file_id ORDER BY run)
)
SELECT run::BIGINT AS run, feed,
       count(file_id) FILTER (is_same IS NULL) AS new_files,
       count(*) FILTER (NOT is_same) AS replaced_files,
       count(*) FILTER (is_same) AS kept_files,
       coalesce(sum(valid) FILTER (is_same IS NOT TRUE), 0)::BIGINT AS records_written,
       coalesce(sum(valid), 0)::BIGINT AS records_staged
FROM (SELECT run, unnest(['game_log_files', 'detail_files', 'box_score_files', 'player_files']) AS feed FROM runs)
LEFT JOIN compared USING (run, feed)
GROUP BY ALL
