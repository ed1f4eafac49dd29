-- Free-kick efficiency per match and player.
-- uses: match_counters
SELECT match_id, player_id, eff_k, penalty, pen_goals, total_kicks,
    coalesce((eff_k + penalty) / nullif(total_kicks, 0), 0) AS fkick_eff
FROM match_counters
