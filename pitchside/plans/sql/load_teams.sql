-- The first usable line of each club in the export.
WITH records AS (
    SELECT line_no, [if(piece[1] = '"', replace(piece[2:-3], '""', '"'), piece[:-2]) FOR piece IN pieces] AS field
    FROM (SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"][^,]*|),') AS pieces FROM team_csv)
    WHERE array_to_string(pieces, '') = line_text || ','
)
SELECT CASE WHEN regexp_full_match(field[2], '-?[0-9]+') THEN TRY_CAST(field[2] AS BIGINT) END AS team_id,
    nullif(field[1], '') AS team_name
FROM records
WHERE team_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY line_no) = 1
