-- Each event that came on time, counted in its two ten-minute windows.
-- uses: distinct_events
SELECT match_id, time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(ts))) - earlier * INTERVAL 5 MINUTE AS window_start,
    count(*) AS n_events, count(*) FILTER (event_code = 8) AS passes, count(*) FILTER (event_code = 1) AS duels,
    count(*) FILTER (event_code = 10) AS shots, count(*) FILTER (event_code = 2) AS fouls
FROM (SELECT *, unnest([0, 1]) AS earlier FROM distinct_events)
WHERE NOT epoch_us(received_at) - epoch_us(ts) > 3600000000
GROUP BY ALL
