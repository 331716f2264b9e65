SELECT player_id, season_id, count(*) AS games, sum(min)::BIGINT AS total_min,
       avg(pts) AS ppg, avg(reb) AS rpg, avg(ast) AS apg,
       sum(fgm) FILTER (fga IS NOT NULL) / nullif(sum(fga) FILTER (fgm IS NOT NULL), 0) AS fg_pct,
       sum(pts) FILTER (fga + fta IS NOT NULL) / nullif(sum(2 * fga + 0.88 * fta) FILTER (pts IS NOT NULL), 0) AS ts_pct
FROM {{player_lines}}
WHERE min > 0 AND season_id IS NOT NULL
GROUP BY ALL
