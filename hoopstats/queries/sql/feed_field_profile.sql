WITH given AS (
    SELECT target, season, total,
           unnest(json_keys(record)) AS field, unnest(json_extract_string(record, '$.*')) AS value
    FROM (SELECT *, count(*) OVER (PARTITION BY target, season) AS total FROM {{records}} WHERE is_current)
)
SELECT target, season, field, count(*) AS present, count(*) - count(value) AS "nulls", max(total) - count(*) AS absent,
       bool_or(column_type IS NOT NULL) AS declared
FROM given LEFT JOIN {{declared_fields}} USING (target, field)
GROUP BY ALL
