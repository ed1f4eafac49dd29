-- The twenty registered players with the most goals.
-- uses: event_increments, players_filled
SELECT (row_number() OVER (ORDER BY goals DESC, player_id))::INTEGER AS place, *
FROM (
    SELECT player_id, player_name, sum(add_sot_goal + add_pen_goals)::BIGINT AS goals,
        sum(add_pen_goals)::BIGINT AS pen_goals
    FROM event_increments JOIN players_filled USING (player_id)
    GROUP BY player_id, player_name
)
WHERE goals > 0
QUALIFY place <= 20
