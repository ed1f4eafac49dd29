-- Each team's summed counters and performances in each match.
-- uses: match_performance, match_counters, team_register
WITH totals AS (
    SELECT match_id, team_id, count(*) AS n_players, avg(player_perf) AS mean_perf,
        first(player_id ORDER BY round(player_perf, 9) DESC, player_id) AS best_player_id,
        coalesce(sum(COLUMNS(match_counters.* EXCLUDE (match_id, player_id))), 0)::BIGINT
    FROM (SELECT match_id, player_id, team_id, player_perf FROM match_performance)
    LEFT JOIN match_counters USING (match_id, player_id)
    GROUP BY match_id, team_id
)
SELECT match_id, team_id, team_name, n_players, sot_goal + pen_goals AS goals, mfoul AS fouls,
    coalesce((anp + 2 * akp) / nullif(np + anp + 2 * kp, 0), 0) AS pass_acc,
    coalesce((dwc + dnc / 2) / nullif(total_duels, 0), 0) AS duel_eff,
    coalesce((eff_k + penalty) / nullif(total_kicks, 0), 0) AS fkick_eff,
    coalesce((sot_goal + shots_on_target / 2) / nullif(total_shots, 0), 0) AS shots_eff,
    mean_perf, best_player_id
FROM totals LEFT JOIN team_register USING (team_id)
