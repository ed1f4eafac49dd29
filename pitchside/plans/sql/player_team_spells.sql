-- Runs of a player's consecutive matches for one team.
-- uses: rating_history
SELECT player_id, row_number() OVER career AS spell_no, team_id,
    min(kickoff) AS first_kickoff, max(kickoff) AS last_kickoff, lead(min(kickoff)) OVER career AS next_kickoff,
    count(*) AS n_matches, arg_min(prev_rating, match_no) AS rating_in, arg_max(rating, match_no) AS rating_out
FROM (
    SELECT *, match_no - row_number() OVER (PARTITION BY player_id, team_id ORDER BY match_no) AS matches_elsewhere
    FROM rating_history
)
GROUP BY player_id, team_id, matches_elsewhere
WINDOW career AS (PARTITION BY player_id ORDER BY min(match_no))
