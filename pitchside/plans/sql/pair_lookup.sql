-- The current chemistry for each request.
-- uses: chemistry_both_ways
SELECT request_id, player_a, player_b,
    CASE WHEN valid IS NOT TRUE THEN 'invalid' WHEN chemistry IS NULL THEN 'never_met' ELSE 'met' END AS status,
    CASE WHEN valid THEN coalesce(chemistry, 0.5) END AS chemistry
FROM (
    SELECT *, player_a != player_b AND player_a IN (SELECT player_id FROM players)
        AND player_b IN (SELECT player_id FROM players) AS valid
    FROM pair_requests
)
LEFT JOIN chemistry_both_ways ON player_id = player_a AND partner_id = player_b
