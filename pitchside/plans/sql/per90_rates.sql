-- Counters per 90 minutes on the pitch.
-- uses: match_participants, match_substitutions, match_counters
WITH timed AS (
    SELECT match_id, player_id,
        if(started, 0, min(sub.sub_minute) FILTER (player_in = player_id)) AS came_on,
        coalesce(max(sub.sub_minute) FILTER (player_out = player_id), 90) AS went_off
    FROM match_participants LEFT JOIN match_substitutions AS sub USING (match_id, team_id)
    WHERE player_id IN (SELECT player_id FROM players)
    GROUP BY match_id, player_id, started
)
SELECT player_id, count(*) AS n_matches,
    sum(greatest(least(greatest(went_off, 0), 90) - least(greatest(came_on, 0), 90), 0))::BIGINT AS minutes_played,
    coalesce(sum(sot_goal + pen_goals), 0) * 90 / nullif(minutes_played, 0) AS goals_90,
    coalesce(sum(total_shots), 0) * 90 / nullif(minutes_played, 0) AS shots_90,
    coalesce(sum(kp), 0) * 90 / nullif(minutes_played, 0) AS key_passes_90,
    coalesce(sum(mfoul), 0) * 90 / nullif(minutes_played, 0) AS fouls_90
FROM timed LEFT JOIN match_counters USING (match_id, player_id)
WHERE came_on IS NOT NULL
GROUP BY player_id
