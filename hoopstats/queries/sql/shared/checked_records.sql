-- Every record with its sorted list of faults, null if it is valid.
WITH records AS MATERIALIZED {{records}}, declared AS {{declared_fields}}, given AS (
    SELECT path, landed_at, array_key, position, target,
           unnest(json_keys(record)) AS field, unnest(json_extract_string(record, '$.*')) AS raw
    FROM records
), texts AS (
    SELECT *, if(target = 'player_detail' AND field = 'GAME_DATE', string_split(raw, 'T')[1], raw) AS v FROM given
), faults AS (
    SELECT path, landed_at, array_key, position, if(column_type IS NULL, 'unknown:', 'bad:') || field AS fault
    FROM texts LEFT JOIN declared USING (target, field)
    WHERE column_type IS NULL OR v IS NOT NULL AND NOT coalesce(CASE column_type
        WHEN 'BIGINT' THEN regexp_full_match(v, '-?\d+(\.0+)?') AND try_cast(v AS BIGINT) IS NOT NULL
        WHEN 'DOUBLE' THEN regexp_full_match(v, '-?\d+(\.\d+)?([eE][+-]?\d+)?') AND isfinite(try_cast(v AS DOUBLE))
        WHEN 'DATE' THEN regexp_full_match(v, '\d{4}-\d\d-\d\d') AND try_cast(v AS DATE) IS NOT NULL
        WHEN 'BOOLEAN' THEN v IN ('true', 'false', '1', '0')
        ELSE true END, false)
    UNION ALL
    SELECT path, landed_at, array_key, position, 'missing:' || field
    FROM records JOIN declared USING (target)
    WHERE required AND (record ->> field) IS NULL
)
SELECT *
FROM records
LEFT JOIN (SELECT * EXCLUDE (fault), list(fault ORDER BY fault) AS errors FROM faults GROUP BY ALL)
    USING (path, landed_at, array_key, position)
