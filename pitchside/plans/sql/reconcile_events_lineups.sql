-- Players found only on the team sheet, or only in the events.
-- uses: match_participants, distinct_events
SELECT match_id, player_id,
    CASE WHEN acted IS NULL THEN 'no_events' WHEN match_id IN (SELECT match_id FROM match_headers) THEN 'not_on_sheet'
        ELSE 'no_header' END AS issue,
    team_id, coalesce(acted, 0) AS n_events
FROM match_participants
FULL JOIN (
    SELECT match_id, player_id, count(*) AS acted FROM distinct_events WHERE player_id IS NOT NULL GROUP BY ALL
) USING (match_id, player_id)
WHERE acted IS NULL OR team_id IS NULL
