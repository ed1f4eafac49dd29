-- The events in feed order, numbered by their run of one match.
-- uses: distinct_events
SELECT *, count(*) FILTER (opens_run) OVER (ORDER BY pos) AS run_no
FROM (
    SELECT event_id, match_id, row_number() OVER feed AS pos,
        lag(match_id) OVER feed IS DISTINCT FROM match_id AS opens_run
    FROM distinct_events
    WINDOW feed AS (ORDER BY seq, event_id)
)
