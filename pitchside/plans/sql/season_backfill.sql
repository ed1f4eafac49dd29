-- One summary row per registered player.
-- uses: career_totals, rating_current, rating_history, chemistry_both_ways
SELECT player_id, goals, fouls, pass_acc, duel_eff, n_matches, mean_perf, rating, coalesce(met, 0) AS partners,
    mean_chemistry
FROM career_totals
JOIN rating_current USING (player_id)
LEFT JOIN (SELECT player_id, avg(player_perf) AS mean_perf FROM rating_history GROUP BY ALL) USING (player_id)
LEFT JOIN (
    SELECT player_id, count(*) AS met, avg(chemistry) AS mean_chemistry FROM chemistry_both_ways GROUP BY ALL
) USING (player_id)
