-- The first usable line of each player in the export.
WITH records AS (
    SELECT line_no, [if(piece[1] = '"', replace(piece[2:-3], '""', '"'), piece[:-2]) FOR piece IN pieces] AS field
    FROM (SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"][^,]*|),') AS pieces FROM player_csv)
    WHERE array_to_string(pieces, '') = line_text || ','
), typed AS (
    SELECT line_no, [nullif(text, '') FOR text IN field] AS words,
        [CASE WHEN regexp_full_match(text, '-?[0-9]+') THEN TRY_CAST(text AS BIGINT) END FOR text IN field] AS whole,
        [
            CASE WHEN regexp_full_match(text, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(text AS DOUBLE) END
            FOR text IN field
        ] AS fraction
    FROM records
)
SELECT words[1] AS player_name, words[2] AS birth_area,
    CASE WHEN regexp_full_match(words[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
        THEN TRY_CAST(words[3] AS TIMESTAMP) END AS birth_date,
    words[4] AS foot, words[5] AS player_role, coalesce(whole[6], 0) AS height, words[7] AS passport_area,
    coalesce(whole[8], 0) AS weight, whole[9] AS player_id, coalesce(whole[10], 0) AS fouls,
    coalesce(whole[11], 0) AS goals, coalesce(whole[12], 0) AS own_goals, coalesce(fraction[13], 0) AS pass_acc,
    coalesce(whole[14], 0) AS num_acc_normal_pass, coalesce(whole[15], 0) AS num_acc_key_pass,
    coalesce(whole[16], 0) AS num_normal_pass, coalesce(whole[17], 0) AS num_key_pass,
    coalesce(fraction[18], 0) AS duel_eff, coalesce(whole[19], 0) AS shots_on_target,
    coalesce(fraction[20], 0) AS rating
FROM typed
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY line_no) = 1
