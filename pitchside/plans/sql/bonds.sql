-- Pairs with good chemistry from at least three matches together.
-- uses: chemistry_current
SELECT p1, p2, chemistry FROM chemistry_current WHERE n_together >= 3 AND chemistry > 0.500000001
