-- Every team of every header, with missing lists as empty ones. team_id is null unless the key is an integer.
SELECT header_no, match_id, kickoff, entry.key AS team_key,
    CASE WHEN regexp_full_match(entry.key, '-?[0-9]+') THEN TRY_CAST(entry.key AS BIGINT) END AS team_id,
    entry.value.side AS side, entry.value.score AS score,
    coalesce([member.player_id FOR member IN entry.value.formation.lineup], []) AS lineup,
    coalesce(entry.value.formation.substitutions, []) AS substitutions
FROM (SELECT *, unnest(map_entries(teams_data)) AS entry FROM match_headers)
