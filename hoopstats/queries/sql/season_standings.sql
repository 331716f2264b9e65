WITH records AS (
    SELECT season_id, team_id,
           count(*) FILTER (pts > opponent_pts) AS wins, count(*) FILTER (pts < opponent_pts) AS losses,
           wins / count(*) AS win_pct, sum(pts)::BIGINT AS points_for, sum(opponent_pts)::BIGINT AS points_against
    FROM {{game_sides}}
    WHERE season_type = 'Regular Season'
    GROUP BY season_id, team_id
)
SELECT *, rank() OVER (PARTITION BY season_id ORDER BY win_pct DESC) AS rank FROM records
