-- The first position of each tag id in each event of a registered player.
SELECT event_id, tag.id AS tag_id, match_id, player_id, event_code, min(pos)::INTEGER AS tag_pos
FROM (SELECT *, unnest(tags) AS tag, generate_subscripts(tags, 1) AS pos FROM match_events)
WHERE tag.id IS NOT NULL AND player_id IN (SELECT player_id FROM players)
GROUP BY ALL
