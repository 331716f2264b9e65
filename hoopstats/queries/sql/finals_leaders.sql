WITH sums AS (
    SELECT player_name AS who, sum(COLUMNS(['pts', 'ast', 'reb', 'blk', 'stl', 'fgm', 'fg3m', 'ftm']))::BIGINT
    FROM {{finals_rows}}
    GROUP BY player_name
), lists AS (
    SELECT list({who: who, n: greatest(pts, 0)} ORDER BY pts DESC NULLS LAST, who NULLS LAST) AS pts,
           list({who: who, n: greatest(ast, 0)} ORDER BY ast DESC NULLS LAST, who NULLS LAST) AS ast,
           list({who: who, n: greatest(reb, 0)} ORDER BY reb DESC NULLS LAST, who NULLS LAST) AS reb,
           list({who: who, n: greatest(blk, 0)} ORDER BY blk DESC NULLS LAST, who NULLS LAST) AS blk,
           list({who: who, n: greatest(stl, 0)} ORDER BY stl DESC NULLS LAST, who NULLS LAST) AS stl,
           list({who: who, n: greatest(fgm, 0)} ORDER BY fgm DESC NULLS LAST, who NULLS LAST) AS fgm,
           list({who: who, n: greatest(fg3m, 0)} ORDER BY fg3m DESC NULLS LAST, who NULLS LAST) AS fg3m,
           list({who: who, n: greatest(ftm, 0)} ORDER BY ftm DESC NULLS LAST, who NULLS LAST) AS ftm,
           max('') AS nobody, max(0) AS zero
    FROM sums
)
SELECT coalesce(pts[1].who, nobody) AS top1_pts, coalesce(pts[1].n, zero) AS pts1,
       coalesce(pts[2].who, nobody) AS top2_pts, coalesce(pts[2].n, zero) AS pts2,
       coalesce(pts[3].who, nobody) AS top3_pts, coalesce(pts[3].n, zero) AS pts3,
       coalesce(ast[1].who, nobody) AS top1_ast, coalesce(ast[1].n, zero) AS ast1,
       coalesce(ast[2].who, nobody) AS top2_ast, coalesce(ast[2].n, zero) AS ast2,
       coalesce(ast[3].who, nobody) AS top3_ast, coalesce(ast[3].n, zero) AS ast3,
       coalesce(reb[1].who, nobody) AS top1_reb, coalesce(reb[1].n, zero) AS reb1,
       coalesce(reb[2].who, nobody) AS top2_reb, coalesce(reb[2].n, zero) AS reb2,
       coalesce(reb[3].who, nobody) AS top3_reb, coalesce(reb[3].n, zero) AS reb3,
       coalesce(blk[1].who, nobody) AS top1_blk, coalesce(blk[1].n, zero) AS blk1,
       coalesce(blk[2].who, nobody) AS top2_blk, coalesce(blk[2].n, zero) AS blk2,
       coalesce(blk[3].who, nobody) AS top3_blk, coalesce(blk[3].n, zero) AS blk3,
       coalesce(stl[1].who, nobody) AS top1_stl, coalesce(stl[1].n, zero) AS stl1,
       coalesce(stl[2].who, nobody) AS top2_stl, coalesce(stl[2].n, zero) AS stl2,
       coalesce(stl[3].who, nobody) AS top3_stl, coalesce(stl[3].n, zero) AS stl3,
       coalesce(fgm[1].who, nobody) AS top1_fgm, coalesce(fgm[1].n, zero) AS fgm1,
       coalesce(fgm[2].who, nobody) AS top2_fgm, coalesce(fgm[2].n, zero) AS fgm2,
       coalesce(fgm[3].who, nobody) AS top3_fgm, coalesce(fgm[3].n, zero) AS fgm3,
       coalesce(fg3m[1].who, nobody) AS top1_fg3m, coalesce(fg3m[1].n, zero) AS fg3m1,
       coalesce(fg3m[2].who, nobody) AS top2_fg3m, coalesce(fg3m[2].n, zero) AS fg3m2,
       coalesce(fg3m[3].who, nobody) AS top3_fg3m, coalesce(fg3m[3].n, zero) AS fg3m3,
       coalesce(ftm[1].who, nobody) AS top1_ftm, coalesce(ftm[1].n, zero) AS ftm1,
       coalesce(ftm[2].who, nobody) AS top2_ftm, coalesce(ftm[2].n, zero) AS ftm2,
       coalesce(ftm[3].who, nobody) AS top3_ftm, coalesce(ftm[3].n, zero) AS ftm3
FROM lists
