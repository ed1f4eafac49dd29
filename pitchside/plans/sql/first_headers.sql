-- The first header sent for each match.
SELECT * FROM match_headers QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY header_no) = 1
