WITH unbeaten AS (
    SELECT *
    FROM (SELECT *, wl IS NOT DISTINCT FROM 'L' AS lost FROM team_games WHERE season_type = 'Regular Season')
    QUALIFY NOT bool_or(lost) OVER (PARTITION BY season_id, team_id ORDER BY game_date, game_id, lost DESC)
)
SELECT if(season_id ~ '\d{5}', season_id[2:] || '-' || right((season_id::INT + 1)::VARCHAR, 2), NULL) AS season,
       team_id, team_name, count(*) AS opening_win_streak
FROM unbeaten
GROUP BY season_id, team_id, team_name
