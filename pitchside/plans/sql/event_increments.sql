-- What each stored event adds to each counter.
-- uses: distinct_events
SELECT *,
    (outcome = 'inaccurate')::INTEGER AS add_np,
    (outcome IN ('accurate key', 'key'))::INTEGER AS add_kp,
    (outcome = 'accurate')::INTEGER AS add_anp,
    (outcome = 'accurate key')::INTEGER AS add_akp,
    (outcome = 'won')::INTEGER AS add_dwc,
    (outcome = 'neutral')::INTEGER AS add_dnc,
    (outcome = 'lost')::INTEGER AS add_dlc,
    (outcome IN ('won', 'neutral', 'lost'))::INTEGER AS add_total_duels,
    (event_code = 3 AND 1801 IN tag_ids)::INTEGER AS add_eff_k,
    (outcome = 'penalty')::INTEGER AS add_penalty,
    (outcome = 'penalty' AND 101 IN tag_ids)::INTEGER AS add_pen_goals,
    (event_code = 3)::INTEGER AS add_total_kicks,
    (event_code = 10)::INTEGER AS add_total_shots,
    (outcome = 'saved')::INTEGER AS add_shots_on_target,
    (outcome = 'goal')::INTEGER AS add_sot_goal,
    (event_code = 2)::INTEGER AS add_mfoul,
    (event_code = 102)::INTEGER AS add_own_goals
FROM (
    SELECT *, CASE
        WHEN event_code = 8 AND 1801 IN tag_ids THEN if(302 IN tag_ids, 'accurate key', 'accurate')
        WHEN event_code = 8 AND 1802 IN tag_ids THEN 'inaccurate'
        WHEN event_code = 8 AND 302 IN tag_ids THEN 'key'
        WHEN event_code = 1 AND 701 IN tag_ids THEN 'lost'
        WHEN event_code = 1 AND 702 IN tag_ids THEN 'neutral'
        WHEN event_code = 1 AND 703 IN tag_ids THEN 'won'
        WHEN event_code = 3 AND sub_event_code = 35 THEN 'penalty'
        WHEN event_code = 10 AND 1801 IN tag_ids THEN if(101 IN tag_ids, 'goal', 'saved')
        ELSE 'none' END AS outcome
    FROM distinct_events
)
