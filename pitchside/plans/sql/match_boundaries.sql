-- One row per run of a match's events.
-- uses: event_runs
SELECT run_no, match_id, arg_min(event_id, pos) AS first_event_id, arg_max(event_id, pos) AS last_event_id,
    count(*) AS n_events, run_no > min(run_no) OVER (PARTITION BY match_id) AS resumed
FROM event_runs
GROUP BY run_no, match_id
