-- Mean rating and chemistry of each line-up's registered members.
-- uses: lineup_members, rating_current, chemistry_current
WITH members AS (
    SELECT request_id, player_id, rating FROM lineup_members JOIN rating_current USING (player_id)
), rated AS (
    SELECT request_id, count(*) AS n_players, avg(rating) AS mean_rating FROM members GROUP BY request_id
), paired AS (
    SELECT a.request_id, count(chemistry) AS pairs_met, avg(coalesce(chemistry, 0.5)) AS mean_chemistry
    FROM members AS a
    JOIN members AS b ON a.request_id = b.request_id AND a.player_id < b.player_id
    LEFT JOIN chemistry_current ON p1 = a.player_id AND p2 = b.player_id
    GROUP BY a.request_id
)
SELECT request_id, coalesce(n_players, 0) AS n_players, coalesce(pairs_met, 0) AS pairs_met, mean_rating, mean_chemistry
FROM lineup_requests LEFT JOIN rated USING (request_id) LEFT JOIN paired USING (request_id)
