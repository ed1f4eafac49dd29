-- Shot efficiency per match and player.
-- uses: match_counters
SELECT match_id, player_id, total_shots, shots_on_target, sot_goal,
    coalesce((sot_goal + shots_on_target / 2) / nullif(total_shots, 0), 0) AS shots_eff
FROM match_counters
