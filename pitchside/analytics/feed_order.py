"""Number a stored season's events in feed order (`seq`, then `event_id`) without a single-partition sort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.analytics.events import deduplicate_events
from pitchside.files import materialize
from pitchside.operators.joins import lookup_join
from pitchside.operators.scan import OrderedGroups, RunningSum, previous

_FEED_ORDER = ("seq", "event_id")
_IS_RUN_START = "NOT (previous_match <=> match_id)"
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def _scan_in_feed_order(events: DataFrame, raw_events: DataFrame) -> OrderedGroups:
    return OrderedGroups.whole(events, _FEED_ORDER, sizes=raw_events).scan(
        previous_match=previous("match_id")
    )


def find_match_boundaries(events: DataFrame) -> DataFrame:
    """Return one row per contiguous run of a match's events, flagging runs after the match's first as `resumed`."""
    runs = materialize(
        _scan_in_feed_order(deduplicate_events(events, "seq", "match_id"), events)
        .scan(run_no=RunningSum(f"int({_IS_RUN_START})"), position=RunningSum("1"))
        .rows()
        .groupBy("run_no", "match_id")
        .agg(
            F.min_by("event_id", "position").alias("first_event_id"),
            F.max_by("event_id", "position").alias("last_event_id"),
            F.count("*").alias("n_events"),
        )
    )
    first_runs = runs.groupBy("match_id").agg(F.min("run_no").alias("first_run"))
    return lookup_join(runs, first_runs, ["match_id"]).selectExpr(
        *runs.columns, "run_no > first_run AS resumed"
    )


def _build_feed_lines(
    events: DataFrame, matches: DataFrame, *extra_cols: str
) -> DataFrame:
    header_lookup = matches.select("match_id", "header_no")
    with_header = lookup_join(
        deduplicate_events(events, "seq", "match_id", *extra_cols),
        header_lookup,
        ["match_id"],
        "left",
        sizes=events,
    )
    emits_header = f"({_IS_RUN_START} AND header_no IS NOT NULL)"
    numbered_events = (
        _scan_in_feed_order(with_header, events)
        .scan(event_pos=RunningSum(f"1 + int({emits_header})"))
        .rows()
    )
    lines = numbered_events.selectExpr(
        "*",
        f"explode(IF({emits_header}, array('header', 'event'), array('event'))) AS kind",
    )
    return lines.selectExpr("*", "event_pos - int(kind = 'header') AS line_pos")


def interleaved_feed(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Return all events as numbered lines, inserting the match header before each run of that match's events."""
    return _build_feed_lines(events, matches).selectExpr(
        "line_pos",
        "kind",
        "match_id",
        "IF(kind = 'header', header_no, NULL) AS header_no",
        "IF(kind = 'event', event_id, NULL) AS event_id",
    )


def _event_json() -> Column:
    fields = """(event_code AS eventId, sub_event_code AS subEventId, tags, player_id AS playerId,
        match_id AS matchId, ts, event_id AS id)"""
    return F.to_json(F.expr(fields), _JSON_OPTIONS)


def _header_json() -> Column:
    teams_schema = """map<string, struct<side: string, score: int, formation: struct<
        lineup: array<struct<playerId: bigint>>,
        bench: array<struct<playerId: bigint>>,
        substitutions: array<struct<playerIn: bigint, playerOut: bigint, minute: int>>>>>"""
    fields = f"(match_id AS wyId, kickoff, coalesce(CAST(teams_data AS {teams_schema}), map()) AS teamsData)"
    return F.to_json(F.expr(fields), _JSON_OPTIONS)


def serialize_feed(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Serialize the interleaved feed as JSON lines (`line_no`, `line_text`) in the streaming jobs' input format."""
    lines = _build_feed_lines(
        events, matches, "player_id", "event_code", "sub_event_code", "tags", "ts"
    )
    event_text = F.when(F.col("kind") == "event", _event_json()).alias("line_text")
    lines = materialize(
        lines.select(F.col("line_pos").alias("line_no"), "kind", "match_id", event_text)
    )
    header_texts = materialize(
        matches.select("match_id", _header_json().alias("line_text"))
    )
    header_lines = lookup_join(
        lines.filter("kind = 'header'").drop("line_text"), header_texts, ["match_id"]
    )
    return (
        lines.filter("kind = 'event'")
        .unionByName(header_lines)
        .select("line_no", "line_text")
    )
