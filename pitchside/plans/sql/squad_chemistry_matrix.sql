-- Every ordered pair of players whose last match was for the same club.
-- uses: rating_current, chemistry_both_ways
SELECT a.team_id, a.player_id AS p1, b.player_id AS p2, pair.chemistry IS NOT NULL AS met,
    coalesce(pair.chemistry, 0.5) AS chemistry
FROM rating_current AS a
JOIN rating_current AS b ON a.team_id = b.team_id AND a.player_id != b.player_id
LEFT JOIN chemistry_both_ways AS pair ON pair.player_id = a.player_id AND pair.partner_id = b.player_id
