-- The ratio after each pass, duel and free kick of the raw feed.
-- uses: feed_increments, players_filled
SELECT event_id, line_no, match_id, player_id,
    CASE event_code WHEN 8 THEN 'pass_acc' WHEN 1 THEN 'duel_eff' ELSE 'fkick_eff' END AS metric,
    coalesce(CASE event_code
        WHEN 8 THEN (num_acc_normal_pass + 2 * num_acc_key_pass + sum(add_anp + 2 * add_akp) OVER career)
            / nullif(num_normal_pass + 2 * num_key_pass + sum(add_np + add_anp + 2 * add_kp) OVER career, 0)
        WHEN 1 THEN sum(add_dwc + add_dnc / 2) OVER this_match / nullif(sum(add_total_duels) OVER this_match, 0)
        ELSE sum(add_eff_k + add_penalty) OVER this_match / sum(add_total_kicks) OVER this_match
    END, 0) AS metric_value
FROM feed_increments JOIN players_filled USING (player_id)
WHERE event_code IN (1, 3, 8)
WINDOW career AS (PARTITION BY player_id ORDER BY line_no),
    this_match AS (PARTITION BY match_id, player_id ORDER BY line_no)
