-- The counters of each registered player in each match.
-- uses: event_increments
SELECT match_id, player_id, sum(COLUMNS('^add_(.*)'))::BIGINT AS '\1'
FROM event_increments SEMI JOIN players USING (player_id)
GROUP BY match_id, player_id
