-- The events without a registered player.
-- uses: distinct_events
SELECT event_id, match_id, player_id, event_code, ts, if(player_id IS NULL, 'no_player', 'no_profile') AS reason
FROM distinct_events ANTI JOIN players USING (player_id)
