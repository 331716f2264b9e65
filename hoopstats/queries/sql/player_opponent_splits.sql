SELECT player_id, split_part(matchup, ' ', 3) AS opponent, if(matchup LIKE '%@%', 'away', 'home') AS venue,
       count(*) AS games, count(*) FILTER (wl = 'W') AS wins, avg(pts) AS ppg, max(pts) AS best_pts
FROM {{player_lines}}
WHERE min > 0 AND regexp_full_match(matchup, '[A-Za-z0-9]+ (vs\.|@) [A-Za-z0-9]+')
GROUP BY ALL
