-- The cube of counters over role, foot and birth area.
-- uses: match_counters, players_filled
SELECT grouping(player_role, foot, birth_area)::INTEGER AS level_code, player_role, foot, birth_area,
    count(DISTINCT player_id) AS n_players, count(DISTINCT match_id) AS n_matches,
    sum(sot_goal + pen_goals)::BIGINT AS goals, sum(mfoul)::BIGINT AS fouls,
    sum(match_counters.own_goals)::BIGINT AS own_goals,
    coalesce(sum(anp + 2 * akp) / nullif(sum(np + anp + 2 * kp), 0), 0) AS pass_acc,
    coalesce(sum(dwc + dnc / 2) / nullif(sum(total_duels), 0), 0) AS duel_eff
FROM match_counters JOIN players_filled USING (player_id)
GROUP BY CUBE (player_role, foot, birth_area)
HAVING count(*) > 0
