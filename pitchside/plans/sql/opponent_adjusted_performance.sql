-- Ten steps of crediting each player with half their opponents' excess strength.
-- uses: match_performance
WITH RECURSIVE plain AS (
    SELECT player_id, count(*) AS n_matches, avg(player_perf) AS mean_perf FROM match_performance GROUP BY player_id
), faced AS (
    SELECT own.player_id, coalesce(other.player_id, own.player_id) AS opponent_id,
        coalesce(1 / nullif(count(other.player_id) OVER (PARTITION BY own.match_id, own.player_id), 0), 0) AS share
    FROM match_performance AS own
    LEFT JOIN match_performance AS other ON other.match_id = own.match_id AND other.team_id != own.team_id
), strengths(step, opponent_id, strength) AS (
    SELECT 0, player_id, mean_perf FROM plain
    UNION ALL
    SELECT step + 1, player_id,
        mean_perf + 0.5 * sum(share * (strength - (SELECT avg(player_perf) FROM match_performance))) / n_matches
    FROM strengths JOIN faced USING (opponent_id) JOIN plain USING (player_id)
    WHERE step < 10
    GROUP BY step, player_id, mean_perf, n_matches
)
SELECT plain.*, strength AS adjusted_perf FROM plain JOIN strengths ON opponent_id = player_id AND step = 10
