SELECT feed, path, landed_at,
       CASE WHEN NOT json_valid(body) THEN 'malformed' WHEN NOT readable THEN 'no_array'
            WHEN records = 0 THEN 'empty' ELSE 'ok' END AS status,
       records, is_current
FROM {{landings}}
