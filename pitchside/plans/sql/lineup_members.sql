-- The distinct ids of each picked line-up.
SELECT request_id, asked_at, unnest(list_distinct(player_ids)) AS player_id FROM lineup_requests
