-- Duel counts within the match after each duel.
-- uses: event_increments
SELECT *, coalesce((dwc + dnc / 2) / nullif(dwc + dnc + dlc, 0), 0) AS duel_eff
FROM (
    SELECT event_id, match_id, player_id, ts, (sum(COLUMNS('^add_(dwc|dnc|dlc)$')) OVER so_far)::BIGINT AS '\1'
    FROM event_increments SEMI JOIN players USING (player_id)
    WHERE event_code = 1
    WINDOW so_far AS (PARTITION BY match_id, player_id ORDER BY ts, event_id)
)
