-- The term of every two rated players of a match.
-- uses: rating_history
SELECT a.match_id, a.player_id AS p1, b.player_id AS p2, a.team_id = b.team_id AS same_team,
    a.delta AS delta1, b.delta AS delta2,
    CASE WHEN delta1 = 0 OR delta2 = 0 THEN 0
        WHEN ((delta1 > 0) = (delta2 > 0)) = same_team THEN abs(delta1 + delta2) / 2
        ELSE -abs(delta1 + delta2) / 2 END AS term
FROM rating_history AS a JOIN rating_history AS b ON a.match_id = b.match_id AND a.player_id < b.player_id
