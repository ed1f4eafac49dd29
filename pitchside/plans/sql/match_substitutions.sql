-- The substitutions of each match's first header.
-- uses: header_teams, first_headers
WITH listed AS (
    SELECT match_id, team_id, generate_subscripts(substitutions, 1)::INTEGER AS sub_no, unnest(substitutions) AS sub
    FROM header_teams
    WHERE team_id IS NOT NULL AND header_no IN (SELECT header_no FROM first_headers)
)
SELECT match_id, team_id, sub_no, sub.player_in, sub.player_out, sub.sub_minute,
    EXISTS (
        FROM listed AS other
        WHERE other.match_id = this.match_id AND other.team_id = this.team_id AND other.sub_no != this.sub_no
            AND other.sub.player_in = this.sub.player_out
    ) AS replaces_substitute
FROM listed AS this
