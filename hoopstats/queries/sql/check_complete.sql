SELECT DISTINCT game_id, game_date
FROM team_games
WHERE game_id NOT IN (SELECT regexp_extract(path, 'game_id=([^/]*)', 1) FROM box_score_files)
