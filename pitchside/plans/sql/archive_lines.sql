-- The numbered lines of each archive's feed. The spacing and key order of line_text are free.
WITH sent AS (
    SELECT archive_id, kind, unnest(objects) AS doc, generate_subscripts(objects, 1) AS source_pos
    FROM (
        SELECT archive_id, 'event' AS kind, json_extract(TRY_CAST(events_json AS JSON), '$[*]') AS objects
        FROM feed_archives
        UNION ALL
        SELECT archive_id, 'header', json_extract(TRY_CAST(headers_json AS JSON), '$[*]') FROM feed_archives
    )
), placed AS (
    SELECT *, if(kind = 'event', doc -> 'matchId', doc -> 'wyId') AS id, TRY_CAST(id AS BIGINT) AS match_id
    FROM sent
    WHERE json_type(id) LIKE '%BIGINT' AND match_id IS NOT NULL
), event_lines AS (
    SELECT *, lag(match_id) OVER (PARTITION BY archive_id ORDER BY source_pos) IS DISTINCT FROM match_id AS opens_run
    FROM placed
    WHERE kind = 'event'
), header_lines AS (
    FROM placed WHERE kind = 'header' QUALIFY source_pos = min(source_pos) OVER (PARTITION BY archive_id, match_id)
)
SELECT archive_id, row_number() OVER (PARTITION BY archive_id ORDER BY event_pos, kind DESC) AS line_pos,
    kind, match_id, source_pos, doc::VARCHAR AS line_text
FROM (
    SELECT archive_id, source_pos AS event_pos, kind, match_id, source_pos, doc FROM event_lines
    UNION ALL
    SELECT archive_id, event_lines.source_pos, 'header', match_id, header_lines.source_pos, header_lines.doc
    FROM event_lines JOIN header_lines USING (archive_id, match_id)
    WHERE opens_run
)
