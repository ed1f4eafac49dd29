-- The events of each team's participants.
-- uses: event_increments, match_participants
SELECT match_id, team_id, count(*) AS n_events, count(*) FILTER (event_code = 8) AS passes,
    count(*) FILTER (event_code = 10) AS shots, count(*) FILTER (event_code = 2) AS fouls,
    sum(add_sot_goal + add_pen_goals)::BIGINT AS goals
FROM event_increments JOIN match_participants USING (match_id, player_id)
GROUP BY match_id, team_id
