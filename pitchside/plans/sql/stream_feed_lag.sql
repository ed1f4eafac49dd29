-- Rows, events and delay per minute received.
SELECT date_trunc('minute', make_timestamp(epoch_us(received_at))) AS minute_start, sum(copies)::BIGINT AS n_rows,
    count(*) AS n_events, count(DISTINCT match_id) AS n_matches, count(*) FILTER (delay > 3600) AS late_events,
    avg(delay) AS mean_lag, max(delay) AS max_lag
FROM (
    SELECT event_id, match_id, received_at, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay, count(*) AS copies
    FROM match_events
    GROUP BY ALL
)
GROUP BY minute_start
