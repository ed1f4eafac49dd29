-- Each pair's chemistry from the side of either player.
-- uses: chemistry_current
SELECT p1 AS player_id, p2 AS partner_id, n_together, chemistry FROM chemistry_current
UNION ALL
SELECT p2, p1, n_together, chemistry FROM chemistry_current
