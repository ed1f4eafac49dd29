-- The counters and ratios of the raw feed's events.
-- uses: feed_increments
SELECT *,
    coalesce((anp + 2 * akp) / nullif(np + anp + 2 * kp, 0), 0) AS pass_acc,
    coalesce((dwc + dnc / 2) / nullif(total_duels, 0), 0) AS duel_eff,
    coalesce((eff_k + penalty) / nullif(total_kicks, 0), 0) AS fkick_eff,
    coalesce((sot_goal + shots_on_target / 2) / nullif(total_shots, 0), 0) AS shots_eff
FROM (
    SELECT match_id, player_id, sum(COLUMNS('^add_(.*)'))::BIGINT AS '\1'
    FROM feed_increments SEMI JOIN players USING (player_id)
    GROUP BY match_id, player_id
)
