-- The raw feed's lines, with their JSON if it is one object, and what kind of line each is.
SELECT *, CASE
    WHEN line_text IS NULL OR regexp_full_match(line_text, '[ \t\r\n]*') THEN 'blank'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
    WHEN json_type(doc, '$.eventId') IS NOT NULL
        THEN if(event_id IS NULL OR event_code IS NULL OR event_match IS NULL, 'bad_event', 'event')
    WHEN header_match IS NOT NULL AND json_type(doc, '$.teamsData') = 'OBJECT' THEN 'header'
    ELSE 'bad_header' END AS kind
FROM (
    SELECT *,
        if(json_type(doc -> 'id') LIKE '%BIGINT', TRY_CAST(doc ->> 'id' AS BIGINT), NULL) AS event_id,
        if(json_type(doc -> 'eventId') LIKE '%BIGINT', TRY_CAST(doc ->> 'eventId' AS BIGINT), NULL) AS event_code,
        if(json_type(doc -> 'matchId') LIKE '%BIGINT', TRY_CAST(doc ->> 'matchId' AS BIGINT), NULL) AS event_match,
        if(json_type(doc -> 'wyId') LIKE '%BIGINT', TRY_CAST(doc ->> 'wyId' AS BIGINT), NULL) AS header_match
    FROM (SELECT *, TRY_CAST(line_text AS JSON) AS doc FROM feed_lines)
)
