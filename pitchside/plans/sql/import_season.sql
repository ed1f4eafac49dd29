-- What importing the raw feed stores for each match.
-- uses: feed_objects, feed_matches, ingest_feed_events, ingest_feed_headers
WITH kickoffs AS (
    SELECT match_id, coalesce(
        CASE WHEN regexp_full_match(doc ->> 'kickoff', '[0-9]{4}(-[0-9]{2}){2}T[0-9]{2}(:[0-9]{2}){2}[.][0-9]{3}Z')
            THEN try_strptime(doc ->> 'kickoff', '%Y-%m-%dT%H:%M:%S.%gZ') END,
        TIMESTAMP '1970-01-01'
    ) AS kickoff
    FROM feed_matches
), events AS (
    SELECT match_id, count(*) AS n_events, sum(len(tag_ids))::BIGINT AS n_tags,
        min(coalesce(ts, kickoff, TIMESTAMP '1970-01-01')) AS first_ts
    FROM ingest_feed_events LEFT JOIN kickoffs USING (match_id)
    WHERE TRY_CAST(event_code AS INTEGER) IS NOT NULL
    GROUP BY match_id
), headers AS (
    SELECT header_match AS match_id, count(*) AS n_headers FROM feed_objects WHERE kind = 'header' GROUP BY ALL
), sheets AS (
    SELECT match_id, len(list_distinct(flatten(list([player_id, player_out])))) AS n_participants,
        count(*) FILTER (entry_kind = 'substitution') AS n_substitutions
    FROM ingest_feed_headers
    GROUP BY match_id
)
SELECT match_id, kickoff, coalesce(n_events, 0) AS n_events, coalesce(n_tags, 0) AS n_tags,
    coalesce(n_headers, 0) AS n_headers, coalesce(n_participants, 0) AS n_participants,
    coalesce(n_substitutions, 0) AS n_substitutions, first_ts
FROM kickoffs
FULL JOIN events USING (match_id)
LEFT JOIN headers USING (match_id)
LEFT JOIN sheets USING (match_id)
