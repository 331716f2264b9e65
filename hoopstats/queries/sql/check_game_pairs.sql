WITH sides AS (SELECT DISTINCT * FROM team_games), games AS (
    SELECT game_id, min(game_date) AS game_date, count(*) = 2 AND count(DISTINCT team_id) = 2 AS paired
    FROM sides
    GROUP BY ALL
), compared AS (
    SELECT game_id,
           bool_or(a.game_date <> b.game_date) AS dates,
           bool_and((a.wl = 'W' AND b.wl = 'L') IS NOT TRUE) AS result,
           bool_or(a.wl = 'W' AND b.wl = 'L' AND a.pts <= b.pts) AS score,
           bool_and((a.matchup = a.team_abbreviation || ' vs. ' || b.team_abbreviation
                     AND b.matchup = b.team_abbreviation || ' @ ' || a.team_abbreviation) IS NOT TRUE) AS matchup
    FROM sides a JOIN sides b USING (game_id)
    WHERE a.team_id <> b.team_id
    GROUP BY ALL
)
SELECT game_id, 'not_two_teams' AS problem, game_date FROM games WHERE NOT paired
UNION ALL
SELECT game_id, problem, game_date
FROM (FROM compared UNPIVOT (found FOR problem IN (dates, result, score, matchup))) JOIN games USING (game_id)
WHERE paired AND found
