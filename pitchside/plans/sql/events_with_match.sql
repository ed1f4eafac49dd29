-- Every event with its match's first header and its player's team.
-- uses: distinct_events, first_headers, match_participants
SELECT event_id, match_id, player_id, header_no, first_headers.kickoff,
    floor((epoch_us(ts) - epoch_us(first_headers.kickoff)) / 60e6)::BIGINT AS match_minute, team_id
FROM distinct_events
LEFT JOIN first_headers USING (match_id)
LEFT JOIN match_participants USING (match_id, player_id)
