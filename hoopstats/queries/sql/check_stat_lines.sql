SELECT game_id, player_id, game_date, rule
FROM (
    SELECT game_id, player_id, game_date,
           pts <> 2 * fgm + coalesce(fg3m, 0) + ftm AS points,
           reb <> oreb + dreb AS rebounds,
           fgm > fga OR fg3m > fg3a OR ftm > fta OR fg3m > fgm AS shots,
           min < 0 AS minutes
    FROM player_games
) UNPIVOT (broken FOR rule IN (points, rebounds, shots, minutes))
WHERE broken
