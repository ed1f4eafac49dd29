-- The rating history with and without late events, from each player's first late event on.
-- uses: event_increments, match_performance, rating_history
WITH on_time AS (
    SELECT match_id, player_id, count(*) FILTER (is_late) AS late_events,
        sum(if(is_late, 0, COLUMNS('^add_(.*)')))::BIGINT AS '\1'
    FROM (SELECT *, epoch_us(received_at) - epoch_us(ts) > 3600000000 AS is_late FROM event_increments)
    GROUP BY match_id, player_id
), scored AS (
    SELECT match_id, player_id, coalesce(late_events, 0) AS late_events,
        factor * (
            coalesce((anp + 2 * akp) / nullif(np + anp + 2 * kp, 0), 0)
            + coalesce((dwc + dnc / 2) / nullif(total_duels, 0), 0)
            + coalesce((eff_k + penalty) / nullif(total_kicks, 0), 0)
            + coalesce(shots_on_target, 0)
        ) / 4 - 0.005::DOUBLE * coalesce(mfoul, 0) - 0.05::DOUBLE * coalesce(own_goals, 0) AS provisional_perf
    FROM (SELECT match_id, player_id, factor FROM match_performance) LEFT JOIN on_time USING (match_id, player_id)
)
SELECT match_id, player_id, late_events, provisional_perf, player_perf,
    list_reduce([0.5::DOUBLE] || list(provisional_perf) OVER career, lambda held, perf: (perf + held) / 2)
        AS provisional_rating,
    rating
FROM scored JOIN rating_history USING (match_id, player_id)
WINDOW career AS (PARTITION BY player_id ORDER BY match_no)
QUALIFY sum(late_events) OVER career > 0
