-- The starting value plus all terms of each pair.
-- uses: chemistry_terms
SELECT p1, p2, count(*) FILTER (same_team) AS n_together, count(*) FILTER (NOT same_team) AS n_against,
    0.5 + sum(term) AS chemistry
FROM chemistry_terms
GROUP BY p1, p2
