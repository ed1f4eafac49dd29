"""Explicit schemas for the input tables, to avoid schema inference."""

from collections.abc import Iterable, Mapping

# Player profile columns, in the order of the player export.
PROFILE_COLUMN_TYPES = {
    "player_name": "string",
    "birth_area": "string",
    "birth_date": "timestamp",
    "foot": "string",
    "player_role": "string",
    "height": "bigint",
    "passport_area": "string",
    "weight": "bigint",
    "player_id": "bigint",
    "fouls": "bigint",
    "goals": "bigint",
    "own_goals": "bigint",
    "pass_acc": "double",
    "num_acc_normal_pass": "bigint",
    "num_acc_key_pass": "bigint",
    "num_normal_pass": "bigint",
    "num_key_pass": "bigint",
    "duel_eff": "double",
    "shots_on_target": "bigint",
    "rating": "double",
}
PERSONAL_DETAIL_COLUMNS = (
    "player_name",
    "birth_area",
    "birth_date",
    "foot",
    "player_role",
    "height",
    "passport_area",
    "weight",
)
CAREER_STAT_COLUMNS = tuple(
    name
    for name in PROFILE_COLUMN_TYPES
    if name not in (*PERSONAL_DETAIL_COLUMNS, "player_id", "rating")
)

# Club columns, in the order of the club export.
TEAM_COLUMN_TYPES = {"team_name": "string", "team_id": "bigint"}


def build_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def build_uniform_ddl(columns: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string in which all columns have the same data type."""
    return build_ddl(dict.fromkeys(columns, data_type))


LINES_SCHEMA = "line_no bigint, line_text string"

_FORMATION_TYPE = """struct<
    lineup: array<struct<player_id: bigint>>,
    bench: array<struct<player_id: bigint>>,
    substitutions: array<struct<player_in: bigint, player_out: bigint, sub_minute: int>>>"""

TABLE_SCHEMAS = {
    "match_events": """event_id bigint, seq bigint, match_id bigint, player_id bigint, event_code int,
        sub_event_code int, tags array<struct<id: int>>, ts timestamp, received_at timestamp""",
    "match_headers": f"""header_no bigint, match_id bigint, kickoff timestamp,
        teams_data map<string, struct<side: string, score: int, formation: {_FORMATION_TYPE}>>""",
    "players": f"row_no bigint, {build_ddl(PROFILE_COLUMN_TYPES)}",
    "teams": f"row_no bigint, {build_ddl(TEAM_COLUMN_TYPES)}",
    "feed_lines": LINES_SCHEMA,
    "feed_archives": "archive_id bigint, events_json string, headers_json string",
    "player_csv": LINES_SCHEMA,
    "team_csv": LINES_SCHEMA,
    "pair_requests": "request_id bigint, asked_at timestamp, player_a bigint, player_b bigint",
    "lineup_requests": "request_id bigint, asked_at timestamp, player_ids array<bigint>",
    "past_chemistry": "record_no bigint, season int, player_a bigint, player_b bigint, meetings int, chemistry double",
}
