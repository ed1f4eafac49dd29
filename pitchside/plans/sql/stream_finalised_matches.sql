-- The ratios of each closed match from the events received before its deadline.
-- uses: event_increments, first_headers
WITH counted AS (
    SELECT match_id, player_id, kickoff + INTERVAL 3 HOUR AS deadline, count(*) AS n_events,
        sum(COLUMNS('^add_(.*)'))::BIGINT AS '\1'
    FROM event_increments JOIN first_headers USING (match_id) SEMI JOIN players USING (player_id)
    WHERE received_at < deadline AND deadline <= (SELECT max(received_at) FROM match_events)
    GROUP BY match_id, player_id, kickoff
)
SELECT match_id, player_id, deadline, n_events,
    coalesce((anp + 2 * akp) / nullif(np + anp + 2 * kp, 0), 0) AS pass_acc,
    coalesce((dwc + dnc / 2) / nullif(total_duels, 0), 0) AS duel_eff,
    coalesce((eff_k + penalty) / nullif(total_kicks, 0), 0) AS fkick_eff,
    coalesce((sot_goal + shots_on_target / 2) / nullif(total_shots, 0), 0) AS shots_eff
FROM counted
