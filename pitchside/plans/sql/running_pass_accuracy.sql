-- Career pass counts after each pass.
-- uses: event_increments, players_filled
SELECT *, coalesce(
    (num_acc_normal_pass + 2 * num_acc_key_pass) / nullif(num_normal_pass + 2 * num_key_pass, 0), 0
) AS pass_acc
FROM (
    SELECT event_id, player_id, match_id, ts,
        (num_acc_normal_pass + sum(add_anp) OVER career)::BIGINT AS num_acc_normal_pass,
        (num_acc_key_pass + sum(add_akp) OVER career)::BIGINT AS num_acc_key_pass,
        (num_normal_pass + sum(add_np + add_anp) OVER career)::BIGINT AS num_normal_pass,
        (num_key_pass + sum(add_kp) OVER career)::BIGINT AS num_key_pass
    FROM event_increments JOIN players_filled USING (player_id)
    WHERE event_code = 8
    WINDOW career AS (PARTITION BY player_id ORDER BY ts, event_id)
)
