-- Reported scores against counted goals.
-- uses: match_participants, event_increments, header_teams, first_headers
WITH counted AS (
    SELECT match_id, team_id, coalesce(sum(add_sot_goal + add_pen_goals), 0)::BIGINT AS goals_scored,
        count(*) FILTER (event_code = 102) AS own_goals
    FROM match_participants LEFT JOIN event_increments USING (match_id, player_id)
    GROUP BY ALL
), reported AS (
    SELECT match_id, team_id, max(score)::BIGINT AS reported_score
    FROM header_teams SEMI JOIN first_headers USING (header_no)
    GROUP BY ALL
)
SELECT match_id, team_id, reported_score, goals_scored,
    (sum(own_goals) OVER (PARTITION BY match_id) - own_goals)::BIGINT AS own_goals_received,
    reported_score - goals_scored - own_goals_received AS score_gap
FROM counted JOIN reported USING (match_id, team_id)
