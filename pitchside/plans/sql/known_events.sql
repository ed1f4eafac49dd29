-- The events of registered players, with their profile.
-- uses: distinct_events, players_filled
SELECT event_id, match_id, player_id, event_code, ts, player_name, player_role, foot
FROM distinct_events JOIN players_filled USING (player_id)
