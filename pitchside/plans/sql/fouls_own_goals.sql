-- Fouls and own goals per match and player.
-- uses: match_counters
SELECT match_id, player_id, mfoul, own_goals FROM match_counters
