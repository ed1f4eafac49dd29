-- Each stored event once, with its tag ids as a list that holds no null.
SELECT * EXCLUDE (tags), coalesce([tag.id FOR tag IN tags IF tag.id IS NOT NULL], []) AS tag_ids
FROM (SELECT DISTINCT ON (event_id) * FROM match_events)
