WITH sums AS (
    SELECT player_name AS who, sum(COLUMNS(['pts', 'ast', 'reb', 'blk', 'stl']))::BIGINT
    FROM player_games
    WHERE season_type = 'Regular Season' AND game_date BETWEEN '2021-01-20' AND '2025-01-20'
    GROUP BY player_name
), lists AS (
    SELECT list({who: who, n: pts} ORDER BY pts DESC NULLS LAST, who NULLS LAST) AS pts,
           list({who: who, n: ast} ORDER BY ast DESC NULLS LAST, who NULLS LAST) AS ast,
           list({who: who, n: reb} ORDER BY reb DESC NULLS LAST, who NULLS LAST) AS reb,
           list({who: who, n: blk} ORDER BY blk DESC NULLS LAST, who NULLS LAST) AS blk,
           list({who: who, n: stl} ORDER BY stl DESC NULLS LAST, who NULLS LAST) AS stl
    FROM sums
)
SELECT pts[1].who AS top_scorer, pts[1].n AS total_pts,
       pts[2].who AS top_scorer2, pts[2].n AS total_pts2,
       pts[3].who AS top_scorer3, pts[3].n AS total_pts3,
       ast[1].who AS top_assist, ast[1].n AS total_ast,
       ast[2].who AS top_assist2, ast[2].n AS total_ast2,
       ast[3].who AS top_assist3, ast[3].n AS total_ast3,
       reb[1].who AS top_rebound, reb[1].n AS total_reb,
       reb[2].who AS top_rebound2, reb[2].n AS total_reb2,
       reb[3].who AS top_rebound3, reb[3].n AS total_reb3,
       blk[1].who AS top_block, blk[1].n AS total_blk,
       blk[2].who AS top_block2, blk[2].n AS total_blk2,
       blk[3].who AS top_block3, blk[3].n AS total_blk3,
       stl[1].who AS top_steal, stl[1].n AS total_stl,
       stl[2].who AS top_steal2, stl[2].n AS total_stl2,
       stl[3].who AS top_steal3, stl[3].n AS total_stl3
FROM lists
