-- The chemistry that the raw feed's ratings give.
-- uses: stream_match_ratings
WITH moved AS (
    SELECT *, if(abs(prev_rating - rating) < 1e-12, 0, prev_rating - rating) AS delta FROM stream_match_ratings
)
SELECT a.player_id AS p1, b.player_id AS p2, count(*) AS meetings,
    0.5 + sum(CASE WHEN a.delta = 0 OR b.delta = 0 THEN 0
        WHEN ((a.delta > 0) = (b.delta > 0)) = (a.team_id = b.team_id) THEN abs(a.delta + b.delta) / 2
        ELSE -abs(a.delta + b.delta) / 2 END) AS chemistry
FROM moved AS a JOIN moved AS b ON a.match_id = b.match_id AND a.player_id < b.player_id
GROUP BY ALL
