-- The lowest player from whom each rated player can be reached along bonds.
-- uses: bonds, rating_history
WITH RECURSIVE arcs AS (
    SELECT p1, p2 FROM bonds UNION ALL SELECT p2, p1 FROM bonds
), reached(player_id, origin) AS (
    SELECT player_id, player_id FROM rating_history
    UNION
    SELECT p2, origin FROM reached JOIN arcs ON p1 = player_id AND origin < p2
)
SELECT player_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size,
    (SELECT count(*) FROM arcs WHERE p1 = player_id) AS n_bonds
FROM reached
GROUP BY player_id
