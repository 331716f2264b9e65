WITH results AS (
    SELECT DISTINCT season_id, team_id, game_date, game_id, wl
    FROM team_games
    WHERE season_type = 'Regular Season' AND season_id IS NOT NULL AND team_id IS NOT NULL AND wl IN ('W', 'L')
), seasons AS (
    SELECT season_id, team_id, string_agg(wl, '' ORDER BY game_date, game_id, wl) AS form, max(game_date) AS last_date
    FROM results
    GROUP BY ALL
)
SELECT season_id, team_id, len(replace(form, 'L', '')) AS wins, len(replace(form, 'W', '')) AS losses,
       form[-1] AS streak_type, len(form) - len(rtrim(form, form[-1])) AS streak_length, last_date
FROM seasons
