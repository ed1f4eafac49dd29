-- Each kind of fault in each header.
-- uses: header_teams
WITH named AS (
    SELECT header_no, match_id, team_key, unnest(list_distinct(
        lineup || [sub.player_in FOR sub IN substitutions] || [sub.player_out FOR sub IN substitutions]
    )) AS player_id
    FROM header_teams
)
SELECT header_no, 'repeated_match' AS issue, match_id FROM match_headers
QUALIFY header_no > min(header_no) OVER (PARTITION BY match_id)
UNION
SELECT header_no, 'not_two_teams', match_id FROM match_headers WHERE cardinality(teams_data) IS DISTINCT FROM 2
UNION
SELECT header_no, 'unknown_team', match_id FROM header_teams ANTI JOIN teams ON teams.team_id::VARCHAR = team_key
UNION
SELECT header_no, 'lineup_not_eleven', match_id FROM header_teams WHERE len(lineup) != 11 OR list_unique(lineup) != 11
UNION
SELECT header_no, 'unknown_player', match_id FROM named ANTI JOIN players USING (player_id)
UNION
SELECT header_no, 'player_in_two_teams', match_id FROM named GROUP BY header_no, match_id, player_id HAVING count(*) > 1
UNION
SELECT header_no, 'incomplete_substitution', match_id FROM (SELECT *, unnest(substitutions) AS sub FROM header_teams)
WHERE sub.player_in IS NULL OR sub.player_out IS NULL OR sub.sub_minute IS NULL
