-- Personal details from the export, career figures from the register.
-- uses: players_filled, load_player_profiles
SELECT *, 'inserted' AS merge_action FROM load_player_profiles ANTI JOIN players_filled USING (player_id)
UNION ALL BY NAME
SELECT *, 'unchanged' AS merge_action FROM players_filled ANTI JOIN load_player_profiles USING (player_id)
UNION ALL BY NAME
SELECT sent.player_name, sent.birth_area, sent.birth_date, sent.foot, sent.player_role, sent.height,
    sent.passport_area, sent.weight,
    kept.* EXCLUDE (player_name, birth_area, birth_date, foot, player_role, height, passport_area, weight),
    if(
        (sent.player_name, sent.birth_area, epoch_us(sent.birth_date), sent.foot, sent.player_role, sent.height,
            sent.passport_area, sent.weight)
        IS NOT DISTINCT FROM
        (kept.player_name, kept.birth_area, epoch_us(kept.birth_date), kept.foot, kept.player_role, kept.height,
            kept.passport_area, kept.weight),
        'unchanged', 'updated'
    ) AS merge_action
FROM players_filled AS kept JOIN load_player_profiles AS sent ON sent.player_id = kept.player_id
