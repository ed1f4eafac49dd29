-- The triangles of bonds.
-- uses: bonds
SELECT ab.p1, ab.p2, bc.p2 AS p3, (ab.chemistry + bc.chemistry + ac.chemistry) / 3 AS mean_chemistry,
    least(ab.chemistry, bc.chemistry, ac.chemistry) AS min_chemistry
FROM bonds AS ab JOIN bonds AS bc ON bc.p1 = ab.p2 JOIN bonds AS ac ON ac.p1 = ab.p1 AND ac.p2 = bc.p2
