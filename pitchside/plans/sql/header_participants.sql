-- The participants that each header names, whether or not it is the first of its match.
-- uses: header_teams
SELECT header_no, match_id, player_id, team_id, kickoff, list_contains(lineup, player_id) AS started,
    [
        sub.sub_minute FOR sub IN substitutions
        IF sub.sub_minute IS NOT NULL AND player_id IN (sub.player_in, sub.player_out)
    ][-1] AS sub_minute
FROM (
    SELECT *, unnest(list_distinct(
        lineup || [sub.player_in FOR sub IN substitutions] || [sub.player_out FOR sub IN substitutions]
    )) AS player_id
    FROM header_teams
    WHERE team_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY header_no, player_id ORDER BY team_id) = 1
