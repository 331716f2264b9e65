-- The player rows of all finals, and a row of nulls for a final without any.
SELECT g.*
FROM {{final_spellings}} f
LEFT JOIN player_games g
    ON g.season_id = f.season_id AND g.season_type = 'Playoffs' AND list_contains(f.spellings, g.matchup)
