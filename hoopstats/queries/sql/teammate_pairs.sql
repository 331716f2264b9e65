WITH lines AS (SELECT * FROM {{player_lines}} WHERE min > 0)
SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS games,
       count(*) FILTER (a.wl = 'W' AND b.wl = 'W') AS wins,
       sum(coalesce(a.pts, 0) + coalesce(b.pts, 0))::BIGINT AS combined_pts,
       min(a.game_date) AS first_date, max(a.game_date) AS last_date
FROM lines a JOIN lines b USING (game_id, team_id)
WHERE a.player_id < b.player_id
GROUP BY ALL
HAVING games >= 20
