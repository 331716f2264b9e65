WITH series AS (
    SELECT season_id, team_id AS team_a, opponent_id AS team_b,
           count(*) FILTER (pts > opponent_pts) AS wins_a, count(*) FILTER (pts < opponent_pts) AS wins_b,
           min(game_date) AS first_date, max(game_date) AS last_date
    FROM {{game_sides}}
    WHERE season_type = 'Playoffs' AND team_id < opponent_id
    GROUP BY ALL
)
SELECT *, CASE WHEN wins_a > wins_b THEN team_a WHEN wins_b > wins_a THEN team_b END AS winner_id, (
    SELECT 1 + least(count(*) FILTER (s.team_a IN (e.team_a, e.team_b)),
                     count(*) FILTER (s.team_b IN (e.team_a, e.team_b)))
    FROM series e
    WHERE e.season_id = s.season_id AND e.first_date < s.first_date
) AS playoff_round
FROM series s
