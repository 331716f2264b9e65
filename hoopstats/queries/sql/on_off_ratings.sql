WITH rated AS (
    SELECT *
    FROM {{stored_box_scores}}
    WHERE team_id IS NOT NULL AND net_rating IS NOT NULL AND poss > 0
    QUALIFY row_number() OVER (
        PARTITION BY entity, game_id, team_id, player_id ORDER BY poss DESC, net_rating DESC, game_date DESC
    ) = 1
)
SELECT year(p.game_date - INTERVAL 9 MONTH) AS season_start, team_id, p.player_id, count(*) AS games,
       sum(p.poss)::BIGINT AS on_poss, (sum(t.poss) - on_poss)::BIGINT AS off_poss,
       sum(p.net_rating * p.poss) / on_poss AS on_net,
       if(off_poss > 0, (sum(t.net_rating * t.poss) - sum(p.net_rating * p.poss)) / off_poss, NULL) AS off_net
FROM rated p JOIN rated t USING (game_id, team_id)
WHERE p.entity = 'player' AND t.entity = 'team'
GROUP BY 1, 2, 3
