-- Events and distinct players per match and kind of event.
-- uses: known_events
SELECT match_id,
    CASE event_code WHEN 1 THEN 'duel' WHEN 2 THEN 'foul' WHEN 3 THEN 'free_kick' WHEN 8 THEN 'pass'
        WHEN 10 THEN 'shot' WHEN 102 THEN 'own_goal' ELSE 'other' END AS event_type,
    count(*) AS n_events, count(DISTINCT player_id) AS n_players
FROM known_events
GROUP BY ALL
