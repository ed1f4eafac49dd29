-- The participants that differ between a match's first and last header.
-- uses: header_participants
WITH earliest AS (
    FROM header_participants WHERE header_no IN (SELECT min(header_no) FROM match_headers GROUP BY match_id)
), latest AS (
    FROM header_participants WHERE header_no IN (SELECT max(header_no) FROM match_headers GROUP BY match_id)
)
SELECT match_id, player_id,
    CASE WHEN earliest.team_id IS NULL THEN 'added' WHEN latest.team_id IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    earliest.team_id AS old_team_id, latest.team_id AS new_team_id,
    earliest.started AS old_started, latest.started AS new_started,
    earliest.sub_minute AS old_sub_minute, latest.sub_minute AS new_sub_minute
FROM earliest FULL JOIN latest USING (match_id, player_id)
WHERE old_team_id IS DISTINCT FROM new_team_id OR old_started IS DISTINCT FROM new_started
    OR old_sub_minute IS DISTINCT FROM new_sub_minute
