-- Counts of headers, rows and events per match.
-- uses: distinct_events
SELECT match_id,
    (SELECT count(*) FROM match_headers WHERE match_headers.match_id = matches.match_id) AS n_headers,
    (SELECT count(*) FROM match_events WHERE match_events.match_id = matches.match_id) AS n_rows,
    count(event_id) AS n_events,
    count(event_id) FILTER (epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late_events,
    count(event_id) FILTER (player_id IS NULL) AS null_player_events,
    count(player_id) FILTER (player_id NOT IN (SELECT player_id FROM players)) AS unknown_events,
    min(ts) AS first_ts, max(ts) AS last_ts, max(received_at) AS last_received
FROM (SELECT match_id FROM match_events UNION SELECT match_id FROM match_headers) AS matches
LEFT JOIN distinct_events USING (match_id)
GROUP BY match_id
