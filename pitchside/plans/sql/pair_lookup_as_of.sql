-- Ratings and chemistry from the matches that kicked off before each request.
-- uses: rating_history, chemistry_terms, first_headers
WITH stood AS (
    SELECT request_id, asked.player_id, coalesce(arg_max(rating, match_no), 0.5) AS rating
    FROM (SELECT request_id, asked_at, unnest([player_a, player_b]) AS player_id FROM pair_requests) AS asked
    LEFT JOIN rating_history ON rating_history.player_id = asked.player_id AND kickoff < asked_at
    WHERE asked.player_id IN (SELECT player_id FROM players)
    GROUP BY ALL
), met AS (
    SELECT request_id, count(term) AS meetings, 0.5 + coalesce(sum(term), 0) AS chemistry
    FROM pair_requests
    LEFT JOIN (chemistry_terms JOIN first_headers USING (match_id))
        ON p1 = least(player_a, player_b) AND p2 = greatest(player_a, player_b) AND kickoff < asked_at
    GROUP BY request_id
)
SELECT asked.request_id, a.rating AS rating_a, b.rating AS rating_b,
    CASE WHEN a.player_id != b.player_id THEN meetings END AS meetings,
    CASE WHEN a.player_id != b.player_id THEN chemistry END AS chemistry
FROM pair_requests AS asked
JOIN met ON met.request_id = asked.request_id
LEFT JOIN stood AS a ON a.request_id = asked.request_id AND a.player_id = player_a
LEFT JOIN stood AS b ON b.request_id = asked.request_id AND b.player_id = player_b
