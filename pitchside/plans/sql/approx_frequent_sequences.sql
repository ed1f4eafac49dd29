-- The three-event sequences that make up a thousandth or more of all.
-- uses: distinct_events
SELECT first_action, second_action, third_action, count(*) AS est_count
FROM (
    SELECT lag(third_action, 2) OVER play AS first_action, lag(third_action) OVER play AS second_action, third_action
    FROM (SELECT *, concat(event_code, ':', sub_event_code) AS third_action FROM distinct_events)
    WINDOW play AS (PARTITION BY match_id ORDER BY ts, event_id)
)
WHERE first_action IS NOT NULL
GROUP BY first_action, second_action, third_action
QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
