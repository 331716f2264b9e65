WITH runs AS (
    SELECT season_id, player_id, max(player_name) AS player_name,
           sum(pts)::BIGINT AS total_points, sum(reb)::BIGINT AS total_rebounds,
           sum(ast)::BIGINT AS total_assists, sum(stl)::BIGINT AS total_steals
    FROM player_games
    WHERE season_type = 'Playoffs'
    GROUP BY ALL
)
SELECT * FROM runs WHERE total_points >= 600 AND total_rebounds >= 200 AND total_assists >= 175 AND total_steals >= 40
