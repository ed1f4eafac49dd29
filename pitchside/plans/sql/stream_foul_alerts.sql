-- Third fouls in feed order, and own goals.
-- uses: distinct_events
SELECT event_id, match_id, player_id, if(event_code = 2, 'third_foul', 'own_goal') AS alert, ts
FROM distinct_events SEMI JOIN players USING (player_id)
WHERE event_code IN (2, 102)
QUALIFY event_code = 102 OR row_number() OVER (PARTITION BY match_id, player_id, event_code ORDER BY seq, event_id) = 3
