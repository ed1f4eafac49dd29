-- The events in feed order, with a header line before each run.
-- uses: event_runs, first_headers
SELECT row_number() OVER (ORDER BY pos, kind DESC) AS line_pos, kind, match_id, header_no, event_id
FROM (
    SELECT pos, 'event' AS kind, match_id, NULL AS header_no, event_id FROM event_runs
    UNION ALL
    SELECT pos, 'header', match_id, header_no, NULL FROM event_runs JOIN first_headers USING (match_id) WHERE opens_run
)
