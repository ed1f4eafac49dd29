-- Duel efficiency per match and player.
-- uses: match_counters
SELECT match_id, player_id, dwc, dnc, dlc, total_duels,
    coalesce((dwc + dnc / 2) / nullif(total_duels, 0), 0) AS duel_eff
FROM match_counters
