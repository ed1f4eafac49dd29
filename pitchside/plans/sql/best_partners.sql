-- The three team-mates with the highest chemistry.
-- uses: chemistry_both_ways, players_filled
SELECT pair.player_id,
    (row_number() OVER (PARTITION BY pair.player_id ORDER BY round(chemistry, 9) DESC, partner_id))::INTEGER AS place,
    partner_id, player_name AS partner_name, n_together, chemistry
FROM chemistry_both_ways AS pair JOIN players_filled ON players_filled.player_id = partner_id
WHERE n_together >= 1
QUALIFY place <= 3
