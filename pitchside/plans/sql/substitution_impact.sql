-- A team's events within 900 seconds of each of its substitutions.
-- uses: match_substitutions, match_participants, event_increments
WITH team_events AS (
    SELECT match_id, team_id, event_code, epoch_us(ts) - epoch_us(kickoff) AS clock,
        add_anp + 2 * add_akp AS arrived, add_np + add_anp + 2 * add_kp AS attempted
    FROM event_increments JOIN match_participants USING (match_id, player_id)
    WHERE player_id IN (SELECT player_id FROM players)
), around AS (
    SELECT *, clock - sub_minute::BIGINT * 60000000 AS since,
        since >= -900000000 AND since < 0 AS is_before, since >= 0 AND since < 900000000 AS is_after
    FROM match_substitutions LEFT JOIN team_events USING (match_id, team_id)
    WHERE sub_minute IS NOT NULL
)
SELECT match_id, team_id, sub_no, sub_minute,
    count(*) FILTER (is_before) AS events_before, count(*) FILTER (is_after) AS events_after,
    count(*) FILTER (is_before AND event_code = 10) AS shots_before,
    count(*) FILTER (is_after AND event_code = 10) AS shots_after,
    coalesce(sum(arrived) FILTER (is_before) / nullif(sum(attempted) FILTER (is_before), 0), 0) AS pass_acc_before,
    coalesce(sum(arrived) FILTER (is_after) / nullif(sum(attempted) FILTER (is_after), 0), 0) AS pass_acc_after
FROM around
GROUP BY ALL
