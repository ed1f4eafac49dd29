-- Opening figures plus the counters of the events received up to each month's end.
-- uses: players_filled, event_increments
WITH monthly AS (
    SELECT player_id, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS load_month,
        count(*) AS new_events, sum(COLUMNS('^add_'))
    FROM event_increments
    GROUP BY player_id, load_month
), season AS (
    SELECT player_id, load_month, new_events,
        (sum(COLUMNS('^add_(.*)')) OVER (PARTITION BY player_id ORDER BY load_month))::BIGINT AS '\1'
    FROM monthly
)
SELECT player_id, load_month, new_events,
    opening.fouls + coalesce(mfoul, 0) AS fouls,
    opening.goals + coalesce(sot_goal + pen_goals, 0) AS goals,
    opening.own_goals + coalesce(season.own_goals, 0) AS own_goals,
    coalesce(
        (num_acc_normal_pass + 2 * num_acc_key_pass + coalesce(anp + 2 * akp, 0))
            / nullif(num_normal_pass + 2 * num_key_pass + coalesce(np + anp + 2 * kp, 0), 0),
        opening.pass_acc
    ) AS pass_acc,
    num_acc_normal_pass + coalesce(anp, 0) AS num_acc_normal_pass,
    num_acc_key_pass + coalesce(akp, 0) AS num_acc_key_pass,
    num_normal_pass + coalesce(np + anp, 0) AS num_normal_pass,
    num_key_pass + coalesce(kp, 0) AS num_key_pass,
    coalesce((dwc + dnc / 2) / nullif(total_duels, 0), opening.duel_eff) AS duel_eff,
    opening.shots_on_target + coalesce(season.shots_on_target, 0) AS shots_on_target
FROM players_filled AS opening JOIN season USING (player_id)
