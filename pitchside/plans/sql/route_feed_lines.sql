-- The kind of each line, and whether an earlier line of that kind has its id.
-- uses: feed_objects
SELECT line_no, kind, CASE kind WHEN 'event' THEN event_match WHEN 'header' THEN header_match END AS match_id,
    kind IN ('event', 'header')
        AND line_no > min(line_no) OVER (PARTITION BY kind, if(kind = 'event', event_id, header_match)) AS is_repeat
FROM feed_objects
