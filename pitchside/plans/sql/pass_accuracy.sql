-- Pass accuracy per match and player.
-- uses: match_counters
SELECT match_id, player_id, np, kp, anp, akp, coalesce((anp + 2 * akp) / nullif(np + anp + 2 * kp, 0), 0) AS pass_acc
FROM match_counters
