"""Parse the live feed: numbered lines (`line_no`, `line_text`) that each hold one JSON event or match header.

All transformations are stateless and row-level, so they work on both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions import parsing
from pitchside.functions.parsing import (
    parse_feed_timestamp,
    parse_integer,
    json_fields,
    parse_json_object,
    json_string,
    json_value,
    bind_once,
)

# JSON key to column name mappings for the integer fields of events and of a header's formation entries.
_EVENT_KEYS = {
    "id": "event_id",
    "matchId": "match_id",
    "playerId": "player_id",
    "eventId": "event_code",
    "subEventId": "sub_event_code",
}
_MEMBER_KEYS = {"playerId": "player_id"}
_CHANGE_KEYS = {
    "playerIn": "player_in",
    "playerOut": "player_out",
    "minute": "sub_minute",
}

TYPED_HEADER = """header_no bigint, match_id bigint, kickoff timestamp,
    teams_data map<string, struct<side: string, score: bigint, formation: struct<
        lineup: array<struct<player_id: bigint>>,
        bench: array<struct<player_id: bigint>>,
        substitutions: array<struct<player_in: bigint, player_out: bigint, sub_minute: bigint>>>>>"""

_IS_EVENT = "event_id IS NOT NULL AND event_code IS NOT NULL AND match_id IS NOT NULL"


def _parse_struct_array(value: Column, columns: dict[str, str]) -> Column:
    """Parse a JSON array into an array of structs with integer fields. `columns` maps JSON keys to field names."""

    def build_struct(fields: Column) -> Column:
        return F.struct(
            *[parse_integer(fields[key]).alias(name) for key, name in columns.items()]
        )

    return F.transform(
        parsing.json_elements(value),
        lambda element: bind_once(json_fields(element, *columns), build_struct),
    )


def _parse_event(text: Column) -> Column:
    """Parse the event fields from a line holding one JSON object. Missing or mistyped fields are null.

    Nearly all lines match the schema and are parsed once. The rest fall back to field-by-field parsing, so that
    one invalid value does not affect the other fields.
    """

    def build_struct(
        fields: Column, integers: list[Column], ts: Column, tags: Column
    ) -> Column:
        scalars = [
            value.alias(name)
            for value, name in zip(integers, _EVENT_KEYS.values(), strict=True)
        ]
        return F.when(
            fields.isNotNull(),
            F.struct(*scalars, ts.alias("ts"), tags["id"].alias("tag_ids")),
        )

    def build_from_typed(fields: Column) -> Column:
        return build_struct(
            fields, [fields[key] for key in _EVENT_KEYS], fields["ts"], fields["tags"]
        )

    def build_from_raw(fields: Column) -> Column:
        integers = [parse_integer(fields[key]) for key in _EVENT_KEYS]
        return build_struct(
            fields,
            integers,
            json_string(fields["ts"]),
            _parse_struct_array(fields["tags"], {"id": "id"}),
        )

    schema = [
        *[f"{key}: bigint" for key in _EVENT_KEYS],
        "ts: string",
        "tags: array<struct<id: bigint>>",
    ]
    raw_fields = bind_once(
        json_value(text), lambda value: json_fields(value, *_EVENT_KEYS, "ts", "tags")
    )
    return F.coalesce(
        bind_once(parse_json_object(text, *schema), build_from_typed),
        bind_once(
            F.when(parse_json_object(text).isNotNull(), raw_fields), build_from_raw
        ),
    )


def _parse_formation(lists: Column) -> Column:
    keys = {
        "lineup": _MEMBER_KEYS,
        "bench": _MEMBER_KEYS,
        "substitutions": _CHANGE_KEYS,
    }
    return F.when(
        lists.isNotNull(),
        F.struct(
            *[_parse_struct_array(lists[name], keys[name]).alias(name) for name in keys]
        ),
    )


def _parse_team(fields: Column) -> Column:
    formation = bind_once(
        json_fields(fields["formation"], "lineup", "bench", "substitutions"),
        _parse_formation,
    )
    side = json_string(fields["side"])
    score = parse_integer(fields["score"])
    return F.when(
        fields.isNotNull(),
        F.struct(
            side.alias("side"), score.alias("score"), formation.alias("formation")
        ),
    )


def _extract_header_fields(text: Column) -> Column:
    return bind_once(
        json_value(text),
        lambda value: json_fields(value, "wyId", "kickoff", "teamsData"),
    )


def _extract_header_match_id(fields: Column) -> Column:
    """Return the header's match ID, or null unless `wyId` is an integer and `teamsData` is an object."""
    return F.when(fields["teamsData"].startswith("{"), parse_integer(fields["wyId"]))


def _parse_header(fields: Column) -> Column:
    teams = parsing.json_entries(fields["teamsData"])
    parsed_teams = F.transform_values(
        teams,
        lambda _, team: bind_once(
            json_fields(team, "side", "score", "formation"), _parse_team
        ),
    )
    kickoff = parse_feed_timestamp(json_string(fields["kickoff"]))
    return F.struct(
        _extract_header_match_id(fields).alias("match_id"),
        kickoff.alias("kickoff"),
        parsed_teams.alias("teams_data"),
    )


def _has_event_key(text: Column) -> Column:
    return F.array_contains(F.json_object_keys(text), "eventId")


def _expand_struct(record: Column) -> Column:
    """Expand a struct into columns. Using a generator prevents downstream filters from re-parsing the line."""
    return F.inline(F.array(record))


def _convert_event_columns(events: DataFrame) -> DataFrame:
    tag_ids = F.coalesce(F.array_compact("tag_ids"), F.array())
    return events.withColumns(
        {"ts": parse_feed_timestamp(F.col("ts")), "tag_ids": tag_ids}
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `kind` to every line, `match_id` to headers, and the `parse_event_lines` columns to events."""
    text = F.col("line_text")
    header_match_id = bind_once(_extract_header_fields(text), _extract_header_match_id)
    kind = (
        F.when(F.expr(_IS_EVENT), "event")
        .when(text.isNull() | text.rlike(r"\A[ \t\r\n]*\z"), "blank")
        .when(parse_json_object(text).isNull(), "malformed")
        .when(_has_event_key(text), "bad_event")
        .when(header_match_id.isNull(), "bad_header")
        .otherwise("header")
    )
    match_id = F.when(F.col("kind") == "event", F.col("match_id")).when(
        F.col("kind") == "header", header_match_id
    )
    parsed = lines.select("line_no", "line_text", _expand_struct(_parse_event(text)))
    return _convert_event_columns(
        parsed.withColumn("kind", kind).withColumn("match_id", match_id)
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add `kind` to every line, plus `match_id` and `record_id` for valid events and headers."""
    record_id_expr = "IF(kind = 'event', event_id, match_id) AS record_id"
    return parse_lines(lines).selectExpr(
        "line_no", "line_text", "kind", "match_id", record_id_expr
    )


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Return one typed row per event line, including duplicates."""
    return _convert_event_columns(
        lines.select(
            "line_no", _expand_struct(_parse_event(F.col("line_text")))
        ).filter(_IS_EVENT)
    )


def parse_header_lines(lines: DataFrame) -> DataFrame:
    """Return one row per header line, including duplicates, in the stored layout with `line_no` as `header_no`."""
    text = F.col("line_text")
    # Headers are rare, so only parse lines that contain the literal key or Unicode escapes that could encode it.
    candidates = lines.filter(text.contains("teamsData") | text.contains("\\u"))
    header = F.when(
        parse_json_object(text).isNotNull() & ~_has_event_key(text),
        bind_once(_extract_header_fields(text), _parse_header),
    )
    return candidates.select(
        F.col("line_no").alias("header_no"), _expand_struct(header)
    ).filter("match_id IS NOT NULL")
