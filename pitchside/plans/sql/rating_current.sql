-- The last rating of every registered player.
-- uses: players_filled, rating_history
SELECT player_id, coalesce(match_no, 0) AS n_matches, match_id AS last_match_id, team_id,
    coalesce(rating_history.rating, 0.5) AS rating
FROM players_filled LEFT JOIN rating_history USING (player_id)
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY match_no DESC) = 1
