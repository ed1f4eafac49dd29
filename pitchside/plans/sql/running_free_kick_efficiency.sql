-- Free-kick counts within the match after each free kick.
-- uses: event_increments
SELECT *, (eff_k + penalty) / total_kicks AS fkick_eff
FROM (
    SELECT event_id, match_id, player_id, ts,
        (sum(COLUMNS('^add_(eff_k|penalty|total_kicks)$')) OVER so_far)::BIGINT AS '\1'
    FROM event_increments SEMI JOIN players USING (player_id)
    WHERE event_code = 3
    WINDOW so_far AS (PARTITION BY match_id, player_id ORDER BY ts, event_id)
)
