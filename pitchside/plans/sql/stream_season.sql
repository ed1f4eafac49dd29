-- A summary per player of the five tables that the separate live jobs keep.
-- uses: stream_player_profiles, stream_match_metrics, stream_running_metrics, stream_match_ratings, stream_chemistry
SELECT player_id, goals, fouls, pass_acc, duel_eff, rating,
    coalesce(active_matches, 0) AS active_matches, coalesce(shots, 0)::BIGINT AS total_shots,
    coalesce(n_running, 0) AS n_running, coalesce(n_matches, 0) AS n_matches, mean_perf,
    coalesce(partners, 0) AS partners, mean_chemistry
FROM stream_player_profiles
LEFT JOIN (
    SELECT player_id, count(*) AS active_matches, sum(total_shots) AS shots FROM stream_match_metrics GROUP BY ALL
) USING (player_id)
LEFT JOIN (SELECT player_id, count(*) AS n_running FROM stream_running_metrics GROUP BY ALL) USING (player_id)
LEFT JOIN (
    SELECT player_id, count(*) AS n_matches, avg(player_perf) AS mean_perf FROM stream_match_ratings GROUP BY ALL
) USING (player_id)
LEFT JOIN (
    SELECT player_id, count(*) AS partners, avg(chemistry) AS mean_chemistry
    FROM (SELECT unnest([p1, p2]) AS player_id, chemistry FROM stream_chemistry)
    GROUP BY ALL
) USING (player_id)
