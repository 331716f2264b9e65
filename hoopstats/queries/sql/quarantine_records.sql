SELECT feed, path, array_key, position, errors, record::VARCHAR AS record
FROM {{checked_records}}
WHERE is_current AND errors IS NOT NULL
