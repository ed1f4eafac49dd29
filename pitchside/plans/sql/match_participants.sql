-- The participants by each match's first header.
-- uses: header_participants, first_headers
SELECT * EXCLUDE (header_no) FROM header_participants WHERE header_no IN (SELECT header_no FROM first_headers)
