-- Season-long ratios and action shares.
-- uses: event_increments
WITH season AS (
    SELECT player_id, count(DISTINCT match_id) AS n_matches,
        count(*) FILTER (event_code IN (1, 2, 3, 8, 10)) AS n_actions,
        count(*) FILTER (event_code = 8) AS passes, count(*) FILTER (event_code = 1) AS duels,
        sum(COLUMNS('^add_(.*)'))::BIGINT AS '\1'
    FROM event_increments SEMI JOIN players USING (player_id)
    GROUP BY player_id
)
SELECT player_id, n_matches, n_actions,
    coalesce((anp + 2 * akp) / nullif(np + anp + 2 * kp, 0), 0) AS pass_acc,
    coalesce((dwc + dnc / 2) / nullif(total_duels, 0), 0) AS duel_eff,
    coalesce((eff_k + penalty) / nullif(total_kicks, 0), 0) AS fkick_eff,
    coalesce((sot_goal + shots_on_target / 2) / nullif(total_shots, 0), 0) AS shots_eff,
    coalesce(passes / nullif(n_actions, 0), 0) AS pass_share,
    coalesce(duels / nullif(n_actions, 0), 0) AS duel_share,
    coalesce(total_kicks / nullif(n_actions, 0), 0) AS kick_share,
    coalesce(total_shots / nullif(n_actions, 0), 0) AS shot_share,
    coalesce(mfoul / nullif(n_actions, 0), 0) AS foul_share
FROM season
