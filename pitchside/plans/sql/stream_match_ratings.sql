-- Scores and ratings of the raw feed's matches, from the events before each one's closing line.
-- uses: ingest_feed_headers, feed_matches, feed_increments
WITH listed AS (
    SELECT match_id, named AS player_id, team_id, line_no AS opened_line, arg_max(sub_minute, entry_no) AS last_minute
    FROM (SELECT * EXCLUDE (player_id), unnest([player_id, player_out]) AS named FROM ingest_feed_headers)
    WHERE named IN (SELECT player_id FROM players)
    GROUP BY match_id, named, team_id, line_no
    QUALIFY team_id = min(team_id) OVER (PARTITION BY match_id, named)
), counted AS (
    SELECT match_id, player_id, sum(COLUMNS('^add_(.*)'))::BIGINT AS '\1'
    FROM feed_increments JOIN feed_matches USING (match_id)
    WHERE closing_line IS NULL OR line_no < closing_line
    GROUP BY match_id, player_id
), scored AS (
    SELECT match_id, player_id, team_id, opened_line,
        coalesce(last_minute / 90, 1.05::DOUBLE) * (
            coalesce((anp + 2 * akp) / nullif(np + anp + 2 * kp, 0), 0)
            + coalesce((dwc + dnc / 2) / nullif(total_duels, 0), 0)
            + coalesce((eff_k + penalty) / nullif(total_kicks, 0), 0)
            + coalesce(shots_on_target, 0)
        ) / 4 AS contrib,
        contrib - 0.005::DOUBLE * coalesce(mfoul, 0) - 0.05::DOUBLE * coalesce(own_goals, 0) AS player_perf
    FROM listed LEFT JOIN counted USING (match_id, player_id)
)
SELECT * EXCLUDE (so_far),
    list_reduce([0.5::DOUBLE] || so_far[:-2], lambda held, perf: (perf + held) / 2) AS prev_rating,
    (player_perf + prev_rating) / 2 AS rating
FROM (SELECT *, list(player_perf) OVER (PARTITION BY player_id ORDER BY opened_line) AS so_far FROM scored)
