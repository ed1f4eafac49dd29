-- The ten best-rated players of each role with five matches or more.
-- uses: rating_current, players_filled, team_register
SELECT player_role,
    (row_number() OVER (PARTITION BY player_role ORDER BY round(latest.rating, 9) DESC, player_id))::INTEGER AS place,
    player_id, player_name, team_name, n_matches, latest.rating
FROM rating_current AS latest JOIN players_filled USING (player_id) LEFT JOIN team_register USING (team_id)
WHERE n_matches >= 5 AND player_role IN ('GK', 'DF', 'MD', 'FW')
QUALIFY place <= 10
