"""Write small synthetic season datasets from Python dicts."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pitchside.sources.schemas import PROFILE_COLUMN_TYPES
from pitchside.sources.tables import get_table_path

KICKOFF = datetime(2023, 12, 2, 15, tzinfo=UTC)

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    "bigint": _ID,
    "double": pa.float64(),
    "string": _TEXT,
    "timestamp": _TIME,
}
_PLAYER_LIST_TYPE = pa.list_(pa.struct({"player_id": _ID}))
_SUBSTITUTIONS_TYPE = pa.list_(
    pa.struct({"player_in": _ID, "player_out": _ID, "sub_minute": _INT})
)
_FORMATION_TYPE = pa.struct(
    {
        "lineup": _PLAYER_LIST_TYPE,
        "bench": _PLAYER_LIST_TYPE,
        "substitutions": _SUBSTITUTIONS_TYPE,
    }
)
_LINES_SCHEMA = {"line_no": _ID, "line_text": _TEXT}

SCHEMAS = {
    "match_events": {
        **dict.fromkeys(("event_id", "seq", "match_id", "player_id"), _ID),
        "event_code": _INT,
        "sub_event_code": _INT,
        "tags": pa.list_(pa.struct({"id": _INT})),
        "ts": _TIME,
        "received_at": _TIME,
    },
    "match_headers": {
        "header_no": _ID,
        "match_id": _ID,
        "kickoff": _TIME,
        "teams_data": pa.map_(
            _TEXT,
            pa.struct({"side": _TEXT, "score": _INT, "formation": _FORMATION_TYPE}),
        ),
    },
    "players": {
        "row_no": _ID,
        **{
            name: _ARROW_TYPES[sql_type]
            for name, sql_type in PROFILE_COLUMN_TYPES.items()
        },
    },
    "teams": {"row_no": _ID, "team_name": _TEXT, "team_id": _ID},
    "feed_lines": _LINES_SCHEMA,
    "feed_archives": {"archive_id": _ID, "events_json": _TEXT, "headers_json": _TEXT},
    "player_csv": _LINES_SCHEMA,
    "team_csv": _LINES_SCHEMA,
    "pair_requests": {
        "request_id": _ID,
        "asked_at": _TIME,
        "player_a": _ID,
        "player_b": _ID,
    },
    "lineup_requests": {
        "request_id": _ID,
        "asked_at": _TIME,
        "player_ids": pa.list_(_ID),
    },
    "past_chemistry": {
        "record_no": _ID,
        "season": _INT,
        "player_a": _ID,
        "player_b": _ID,
        "meetings": _INT,
        "chemistry": pa.float64(),
    },
}


def write_season(folder: Path, **tables: list[dict]) -> str:
    """Write all season tables as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(schema)),
            get_table_path(str(folder), name),
        )
    return str(folder)


def add_row_numbers(rows: list[dict], *columns: str) -> list[dict]:
    """Return the rows with a 1-based row number in each of the given columns."""
    return [
        dict.fromkeys(columns, row_number) | row
        for row_number, row in enumerate(rows, 1)
    ]


def lines(texts: list[str | None]) -> list[dict]:
    return add_row_numbers([{"line_text": text} for text in texts], "line_no")


def make_event(
    player_id: int | None, event_code: int, *tags: int, match_id: int = 1, **overrides
) -> dict:
    """Build an event row without `event_id` or `seq`. It arrives on time unless `received_at` is overridden."""
    ts = overrides.pop("ts", KICKOFF)
    event_fields = {"event_code": event_code, "tags": [{"id": tag} for tag in tags]}
    timestamps = {"ts": ts, "received_at": ts + timedelta(seconds=2)}
    return {
        "match_id": match_id,
        "player_id": player_id,
        **event_fields,
        **timestamps,
        **overrides,
    }


def make_team(
    lineup: list[int | None],
    *substitutions: tuple,
    side: str | None = "home",
    score: int | None = 0
) -> dict:
    """Build a team entry for a match header. Each substitution is (player in, player out, minute)."""
    formation = {
        "lineup": [{"player_id": player_id} for player_id in lineup],
        "substitutions": [
            dict(zip(_SUBSTITUTIONS_TYPE.value_type.names, sub, strict=True))
            for sub in substitutions
        ],
    }
    return {"side": side, "score": score, "formation": formation}


def make_header(match_id: int, teams: dict | None, kickoff: datetime = KICKOFF) -> dict:
    """Build a match header row without `header_no`."""
    teams_data = (
        None if teams is None else {str(key): value for key, value in teams.items()}
    )
    return {"match_id": match_id, "kickoff": kickoff, "teams_data": teams_data}
