-- Each pair's chemistry after every match that the two shared.
-- uses: chemistry_terms, first_headers
SELECT p1, p2, match_id, kickoff, count(*) OVER so_far AS meeting_no, same_team, term,
    0.5 + sum(term) OVER so_far AS chemistry
FROM chemistry_terms JOIN first_headers USING (match_id)
WINDOW so_far AS (PARTITION BY p1, p2 ORDER BY kickoff, match_id)
