-- Runs of a player's events that are at most 120 seconds apart.
-- uses: distinct_events
WITH gaps AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY match_id, player_id ORDER BY ts)) AS gap
    FROM distinct_events SEMI JOIN players USING (player_id)
    WHERE NOT epoch_us(received_at) - epoch_us(ts) > 3600000000
)
SELECT match_id, player_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_events,
    count(*) FILTER (event_code = 10) AS shots
FROM (
    SELECT *, count(*) FILTER (gap > 120000000) OVER (PARTITION BY match_id, player_id ORDER BY ts) AS burst FROM gaps
)
GROUP BY match_id, player_id, burst
HAVING count(*) >= 3
