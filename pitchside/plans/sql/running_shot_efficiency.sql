-- Shot counts and efficiency within the match after every shot.
-- uses: event_increments
SELECT event_id, match_id, player_id, ts,
    (sum(add_sot_goal) OVER so_far)::BIGINT AS sot_goal,
    (sum(add_shots_on_target) OVER so_far)::BIGINT AS shots_on_target,
    count(*) OVER so_far AS total_shots,
    (sot_goal + shots_on_target / 2) / total_shots AS shots_eff
FROM event_increments
WHERE event_code = 10 AND player_id IN (SELECT player_id FROM players)
WINDOW so_far AS (PARTITION BY match_id, player_id ORDER BY ts, event_id)
