-- The first record of each club.
SELECT team_id, team_name
FROM teams
WHERE team_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY row_no) = 1
