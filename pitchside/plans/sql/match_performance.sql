-- Contribution and performance of each registered participant.
-- uses: match_participants, match_counters
SELECT *, contrib - 0.005::DOUBLE * mfoul - 0.05::DOUBLE * own_goals AS player_perf
FROM (
    SELECT match_id, player_id, team_id, kickoff, coalesce(sub_minute / 90, 1.05::DOUBLE) AS factor,
        factor * (
            coalesce((anp + 2 * akp) / nullif(np + anp + 2 * kp, 0), 0)
            + coalesce((dwc + dnc / 2) / nullif(total_duels, 0), 0)
            + coalesce((eff_k + penalty) / nullif(total_kicks, 0), 0)
            + coalesce(shots_on_target, 0)
        ) / 4 AS contrib,
        coalesce(mfoul, 0) AS mfoul, coalesce(own_goals, 0) AS own_goals
    FROM match_participants LEFT JOIN match_counters USING (match_id, player_id)
    WHERE player_id IN (SELECT player_id FROM players)
)
