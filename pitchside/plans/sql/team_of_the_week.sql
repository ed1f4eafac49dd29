-- The best mean performances of each week and role.
-- uses: match_performance, players_filled
SELECT week_start, player_role, (row_number() OVER best_first)::INTEGER AS place, player_id, n_matches, mean_perf
FROM (
    SELECT date_trunc('week', make_timestamp(epoch_us(kickoff)))::DATE AS week_start, player_role, player_id,
        count(*) AS n_matches, avg(player_perf) AS mean_perf
    FROM match_performance JOIN players_filled USING (player_id)
    GROUP BY ALL
)
WINDOW best_first AS (PARTITION BY week_start, player_role ORDER BY round(mean_perf, 9) DESC, player_id)
QUALIFY place <= CASE player_role WHEN 'GK' THEN 1 WHEN 'DF' THEN 4 WHEN 'MD' THEN 4 WHEN 'FW' THEN 2 END
