-- Twenty steps of weighted PageRank over team-mates with good chemistry.
-- uses: chemistry_both_ways
WITH RECURSIVE links AS (
    SELECT player_id, partner_id, chemistry - 0.5 AS weight
    FROM chemistry_both_ways
    WHERE n_together >= 1 AND chemistry > 0.500000001
), linked AS (
    SELECT player_id, count(*) AS n_links, sum(weight) AS total_weight, count(*) OVER () AS n
    FROM links
    GROUP BY player_id
), scores(step, player_id, score) AS (
    SELECT 0, player_id, 1 / n FROM linked
    UNION ALL
    SELECT step + 1, partner_id, 0.15 / n + 0.85 * sum(score * weight / total_weight)
    FROM scores JOIN links USING (player_id) JOIN linked USING (player_id)
    WHERE step < 20
    GROUP BY step, partner_id, n
)
SELECT player_id, n_links, total_weight, score AS influence FROM linked JOIN scores USING (player_id) WHERE step = 20
