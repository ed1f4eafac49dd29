"""Team sheets flattened from match headers: participants, their teams and their playing time.

All rows for a match come from a single header row, so groups keyed by match are small by construction.
They also preserve the partitioning of `get_first_headers`, which is the only shuffle here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.parsing import parse_integer
from pitchside.operators.picks import first_per_key


def get_first_headers(headers: DataFrame) -> DataFrame:
    """Deduplicate headers by `match_id`, keeping the first one sent."""
    return first_per_key(headers, ["match_id"], "header_no")


def explode_team_sheets(matches: DataFrame) -> DataFrame:
    """Return one row per header and team with side, score, lineup and substitutions, dropping non-integer team keys."""
    teams = matches.selectExpr(
        "match_id", "header_no", "kickoff", "explode(teams_data) AS (team_key, team)"
    )
    return teams.select(
        "match_id",
        "header_no",
        "kickoff",
        parse_integer(F.col("team_key")).alias("team_id"),
        "team.side",
        "team.score",
        F.col("team.formation.lineup.player_id").alias("lineup"),
        "team.formation.substitutions",
    ).filter("team_id IS NOT NULL")


def _explode_entries(matches: DataFrame) -> DataFrame:
    lineup_expr = """transform(lineup, (id, i) -> (
        'lineup' AS entry_kind, i + 1 AS entry_no, id AS player_id, NULL AS player_out, NULL AS sub_minute))"""
    subs_expr = """transform(substitutions, (change, i) -> (
        'substitution' AS entry_kind, i + 1 AS entry_no, change.player_in AS player_id,
        change.player_out AS player_out, change.sub_minute AS sub_minute))"""
    return explode_team_sheets(matches).selectExpr(
        "*", f"inline(flatten(array_compact(array({lineup_expr}, {subs_expr}))))"
    )


def get_sheet_entries(matches: DataFrame) -> DataFrame:
    """Return one row per entry in each team's lineup and substitutions, exactly as listed."""
    return _explode_entries(matches).select(
        "match_id",
        "team_id",
        "entry_kind",
        "entry_no",
        "header_no",
        "player_id",
        "player_out",
        "sub_minute",
    )


def participants(matches: DataFrame) -> DataFrame:
    """Return one row per match and player listed in a lineup or substitution. Expects one header per match.

    A player listed by several teams is assigned to the lowest `team_id`. `sub_minute` is the minute of the last
    listed substitution involving the player; `minute_on` and `minute_off` are the first minute at which they
    came on and the last at which they went off.
    """
    player_entries = _explode_entries(matches).selectExpr(
        "match_id",
        "header_no",
        "kickoff",
        "team_id",
        "score",
        "entry_kind = 'lineup' AS starts",
        "entry_no",
        "sub_minute AS minute",
        "stack(2, player_id, false, player_out, true) AS (player_id, leaves)",
    )
    team_participants = (
        player_entries.filter("player_id IS NOT NULL")
        .groupBy("match_id", "player_id", "team_id", "header_no", "kickoff")
        .agg(
            F.expr("any(starts) AS started"),
            F.expr(
                "max_by(minute, entry_no) FILTER (WHERE minute IS NOT NULL) AS sub_minute"
            ),
            F.expr("min(minute) FILTER (WHERE NOT leaves) AS minute_on"),
            F.expr("max(minute) FILTER (WHERE leaves) AS minute_off"),
            F.expr("max(score) AS team_score"),
        )
    )
    return first_per_key(team_participants, ["match_id", "player_id"], "team_id")


def get_substitutions(matches: DataFrame) -> DataFrame:
    """Return one row per listed substitution. Expects one header per match."""
    return (
        explode_team_sheets(matches)
        .selectExpr("*", "posexplode(substitutions) AS (position, change)")
        .selectExpr(
            "match_id",
            "team_id",
            "position + 1 AS sub_no",
            "change.*",
            """size(filter(substitutions, (other, i) -> i != position AND other.player_in = change.player_out)) > 0
               AS replaces_substitute""",
        )
    )


def player_team_map() -> Column:
    """Aggregate a match's participants into a player-to-team map, so that events need only one join."""
    return F.expr("map_from_entries(collect_list((player_id, team_id))) AS team_of")


def rosters(matches: DataFrame) -> DataFrame:
    """Return one row per match with the player-to-team map `team_of`, including matches with no participants."""
    team_maps = participants(matches).groupBy("match_id").agg(player_team_map())
    return matches.select("match_id", "header_no", "kickoff").join(
        team_maps, "match_id", "left"
    )
