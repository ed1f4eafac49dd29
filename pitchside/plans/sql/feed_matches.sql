-- The first header line of each match, and that of the next match.
-- uses: feed_objects
SELECT header_match AS match_id, min(line_no) AS opened_line, arg_min(doc, line_no) AS doc,
    lead(min(line_no)) OVER (ORDER BY min(line_no)) AS closing_line
FROM feed_objects
WHERE kind = 'header'
GROUP BY header_match
