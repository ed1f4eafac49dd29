-- The list entries of each match's first header line.
-- uses: feed_matches
WITH sheets AS (
    SELECT match_id, opened_line, unnest(json_keys(doc, '$.teamsData')) AS team_key,
        unnest(json_extract(doc, '$.teamsData.*')) AS team
    FROM feed_matches
), lists AS (
    SELECT *, 'lineup' AS entry_kind, json_extract(team, '$.formation.lineup[*]') AS entries FROM sheets
    UNION ALL
    SELECT *, 'substitution', json_extract(team, '$.formation.substitutions[*]') FROM sheets
), entries AS (
    SELECT *,
        if(json_type(entry -> 'playerId') LIKE '%BIGINT', TRY_CAST(entry ->> 'playerId' AS BIGINT), NULL) AS starter,
        if(json_type(entry -> 'playerIn') LIKE '%BIGINT', TRY_CAST(entry ->> 'playerIn' AS BIGINT), NULL) AS coming,
        if(json_type(entry -> 'playerOut') LIKE '%BIGINT', TRY_CAST(entry ->> 'playerOut' AS BIGINT), NULL) AS going,
        if(json_type(entry -> 'minute') LIKE '%BIGINT', TRY_CAST(entry ->> 'minute' AS BIGINT), NULL) AS at_minute
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no FROM lists)
)
SELECT match_id, TRY_CAST(team_key AS BIGINT) AS team_id, entry_kind, entry_no, opened_line AS line_no,
    if(entry_kind = 'lineup', starter, coming) AS player_id, if(entry_kind = 'lineup', NULL, going) AS player_out,
    if(entry_kind = 'lineup', NULL, at_minute) AS sub_minute
FROM entries
WHERE regexp_full_match(team_key, '-?[0-9]+') AND team_id IS NOT NULL
