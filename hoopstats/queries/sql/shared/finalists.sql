-- The winner and loser on each season's last playoff date.
SELECT max(season_id) AS season_id,
       max(if(wl = 'W', team_abbreviation, '')) AS winner,
       max(if(wl = 'L', team_abbreviation, '')) AS loser
FROM team_games SEMI JOIN (
    SELECT max(game_date) AS game_date FROM team_games WHERE season_type = 'Playoffs' GROUP BY season_id
) USING (game_date)
GROUP BY game_date
