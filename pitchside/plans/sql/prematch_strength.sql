-- Rating and chemistry of each starting line-up before its match.
-- uses: match_participants, rating_history, chemistry_terms, first_headers
WITH starters AS (
    SELECT rating_history.* FROM rating_history JOIN match_participants USING (match_id, player_id) WHERE started
), earlier AS (
    SELECT match_id, p1, p2, 0.5 + sum(term) OVER (PARTITION BY p1, p2 ORDER BY kickoff, match_id) - term AS chemistry
    FROM chemistry_terms JOIN first_headers USING (match_id)
), paired AS (
    SELECT a.match_id, a.team_id, avg(chemistry) AS mean_chemistry
    FROM starters AS a
    JOIN starters AS b ON a.match_id = b.match_id AND a.team_id = b.team_id
    JOIN earlier ON earlier.match_id = a.match_id AND p1 = a.player_id AND p2 = b.player_id
    GROUP BY ALL
)
SELECT match_id, team_id, count(*) AS n_starters, avg(prev_rating) AS mean_rating, mean_chemistry
FROM starters LEFT JOIN paired USING (match_id, team_id)
GROUP BY ALL
