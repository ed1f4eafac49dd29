-- The rating before each match is the fold of all the player's earlier performances, in order.
-- uses: match_performance
SELECT match_id, player_id, team_id, kickoff, len(so_far) AS match_no, player_perf,
    list_reduce([0.5::DOUBLE] || so_far[:-2], lambda held, perf: (perf + held) / 2) AS prev_rating,
    (player_perf + prev_rating) / 2 AS rating,
    if(abs(prev_rating - rating) < 1e-12, 0, prev_rating - rating) AS delta
FROM (
    SELECT *, list(player_perf) OVER (PARTITION BY player_id ORDER BY kickoff, match_id) AS so_far
    FROM match_performance
)
