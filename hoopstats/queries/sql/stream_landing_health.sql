SELECT feed, to_timestamp(floor(epoch(landed_at) / 3600) * 3600) AS hour_start, count(*) AS landings,
       count(*) FILTER (NOT readable) AS unreadable, coalesce(sum(records), 0)::BIGINT AS records,
       sum(strlen(body))::BIGINT AS body_bytes
FROM {{landings}}
GROUP BY ALL
