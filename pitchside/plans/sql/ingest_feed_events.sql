-- The first line of each event.
-- uses: feed_objects
SELECT event_id, line_no, event_match AS match_id,
    if(json_type(doc -> 'playerId') LIKE '%BIGINT', TRY_CAST(doc ->> 'playerId' AS BIGINT), NULL) AS player_id,
    event_code,
    if(json_type(doc -> 'subEventId') LIKE '%BIGINT', TRY_CAST(doc ->> 'subEventId' AS BIGINT), NULL)
        AS sub_event_code,
    CASE WHEN regexp_full_match(doc ->> 'ts', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z')
        THEN try_strptime(doc ->> 'ts', '%Y-%m-%dT%H:%M:%S.%gZ') END AS ts,
    [
        (tag ->> 'id')::BIGINT FOR tag IN json_extract(doc, '$.tags[*]')
        IF json_type(tag, '$.id') LIKE '%BIGINT' AND TRY_CAST(tag ->> 'id' AS BIGINT) IS NOT NULL
    ] AS tag_ids
FROM feed_objects
WHERE kind = 'event'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY line_no) = 1
