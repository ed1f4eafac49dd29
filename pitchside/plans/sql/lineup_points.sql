-- The members' performances in the 336 hours from each request.
-- uses: lineup_members, match_performance
SELECT *, rank() OVER (PARTITION BY week_start ORDER BY round(points, 8) DESC) AS place
FROM (
    SELECT request_id, date_trunc('week', make_timestamp(epoch_us(asked_at)))::DATE AS week_start,
        count(player_perf) AS n_appearances, coalesce(sum(player_perf), 0) AS points
    FROM lineup_requests
    LEFT JOIN lineup_members USING (request_id, asked_at)
    LEFT JOIN match_performance ON match_performance.player_id = lineup_members.player_id
        AND epoch_us(kickoff) - epoch_us(asked_at) BETWEEN 0 AND 336 * 3600000000 - 1
    GROUP BY ALL
)
