WITH careers AS (
    SELECT player_id, game_id, game_date, row_number() OVER career AS game_number,
           (sum(coalesce(pts, 0)) OVER career)::BIGINT AS career_pts
    FROM {{player_lines}}
    WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_id)
), reached AS (
    SELECT player_id, milestone, game_id, game_date, game_number, career_pts
    FROM (SELECT *, unnest(generate_series(500, career_pts, 500)) AS milestone FROM careers)
    QUALIFY game_number = min(game_number) OVER (PARTITION BY player_id, milestone)
)
SELECT *, rank() OVER (PARTITION BY milestone ORDER BY game_number) AS speed_rank FROM reached
