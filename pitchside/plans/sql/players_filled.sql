-- The first record of each player, with missing numbers as zero.
SELECT player_name, birth_area, birth_date, foot, player_role, coalesce(height, 0)::BIGINT AS height,
    passport_area, coalesce(weight, 0)::BIGINT AS weight, player_id,
    coalesce(fouls, 0)::BIGINT AS fouls,
    coalesce(goals, 0)::BIGINT AS goals,
    coalesce(own_goals, 0)::BIGINT AS own_goals,
    coalesce(pass_acc, 0) AS pass_acc,
    coalesce(num_acc_normal_pass, 0)::BIGINT AS num_acc_normal_pass,
    coalesce(num_acc_key_pass, 0)::BIGINT AS num_acc_key_pass,
    coalesce(num_normal_pass, 0)::BIGINT AS num_normal_pass,
    coalesce(num_key_pass, 0)::BIGINT AS num_key_pass,
    coalesce(duel_eff, 0) AS duel_eff,
    coalesce(shots_on_target, 0)::BIGINT AS shots_on_target,
    coalesce(rating, 0) AS rating
FROM players
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY row_no) = 1
