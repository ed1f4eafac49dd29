-- Each pair's meetings in earlier seasons, and the chemistry that it gained per meeting.
SELECT p1, p2, sum(meetings)::BIGINT AS meetings, sum(chemistry - 0.5) / sum(meetings) AS gain
FROM (
    SELECT least(player_a, player_b) AS p1, greatest(player_a, player_b) AS p2, meetings, chemistry
    FROM past_chemistry
    WHERE player_a != player_b AND meetings > 0 AND isfinite(chemistry)
        AND player_a IN (SELECT player_id FROM players) AND player_b IN (SELECT player_id FROM players)
    QUALIFY row_number() OVER (PARTITION BY season, p1, p2 ORDER BY record_no) = 1
)
GROUP BY p1, p2
