"""Parse feed archives. Each is a pair of JSON files: an array of events and an array of match headers."""

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitchside.operators.picks import first_per_key

# The JSON key that holds the match ID for each record type.
_MATCH_KEYS = {"event": "matchId", "header": "wyId"}
_ELEMENT = pa.schema(
    {
        "archive_id": pa.int64(),
        "kind": pa.string(),
        "match_id": pa.int64(),
        "source_pos": pa.int64(),
        "line_text": pa.string(),
        "reason": pa.string(),
    }
)
_SPACE = " \t\r\n"
_SEPARATOR = re.compile(f"[{_SPACE}]*,[{_SPACE}]*")
_LINE_BREAK = re.compile(f"[\r\n][{_SPACE}]*")

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")


def _split_array(text: str) -> Iterator[tuple[object, str]]:
    """Yield each element's parsed value and raw text. Raise ValueError unless the input is exactly one JSON array.

    Spark's parsers can only re-serialize an element, which turns 7.0 into 7 or 1e400 into "Infinity".
    """
    text = text.strip(_SPACE)
    decoder = json.JSONDecoder(parse_constant=_reject_json_constant)
    if not (text.startswith("[") and text.endswith("]")):
        raise ValueError("The text is not an array.")
    array_body, start = text[1:-1].strip(_SPACE), 0
    while array_body:
        value, end = decoder.raw_decode(array_body, start)
        yield value, array_body[start:end]
        if end == len(array_body):
            return
        if not (separator := _SEPARATOR.match(array_body, end)):
            raise ValueError("An element is followed by something other than a comma.")
        start = separator.end()


def _file_rows(archive_id: int, kind: str, text: str | None) -> list[dict]:
    file_fields = {"archive_id": archive_id, "kind": kind}
    rows = []
    if text is None:
        return [file_fields | {"reason": "missing"}]
    try:
        for position, (value, raw_text) in enumerate(_split_array(text), 1):
            match_id = value.get(_MATCH_KEYS[kind]) if isinstance(value, dict) else None
            is_valid_id = type(match_id) is int and -(2**63) <= match_id < 2**63
            line_fields = {
                "source_pos": position,
                "line_text": _LINE_BREAK.sub("", raw_text),
            }
            rows.append(
                file_fields
                | line_fields
                | {"match_id": match_id if is_valid_id else None}
            )
    except (ValueError, RecursionError):
        return [file_fields | {"reason": "not_a_json_array"}]
    return rows


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive_id, kind, content in zip(*batch.columns, strict=True):
            text = (
                content.as_py().decode(errors="replace") if content.is_valid else None
            )
            yield pa.RecordBatch.from_pylist(
                _file_rows(archive_id.as_py(), kind.as_py(), text), _ELEMENT
            )


def parse_archives(archives: DataFrame) -> DataFrame:
    """Return one row per element of each file, with its raw text on one line, its position and its match ID, if any.

    A file that is missing or is not one complete JSON array produces a single row with the error in `reason`.
    """
    unpivot_expr = "stack(2, 'event', binary(events_json), 'header', binary(headers_json)) AS (kind, content)"
    return archives.selectExpr("archive_id", unpivot_expr).mapInArrow(
        _split_files, from_arrow_schema(_ELEMENT)
    )


def build_archive_feeds(elements: DataFrame) -> DataFrame:
    """Build each archive's numbered feed lines: events in order, with a header inserted whenever the match changes.

    Each archive comes from a single input row, which bounds the size of the window partitions.
    """
    archive_window = Window.partitionBy("archive_id")
    valid_elements = elements.where("match_id IS NOT NULL")
    events = valid_elements.where("kind = 'event'").withColumn(
        "event_pos", F.col("source_pos")
    )
    run_starts = (
        events.withColumn(
            "previous_match",
            F.lag("match_id").over(archive_window.orderBy("event_pos")),
        )
        .where("NOT (previous_match <=> match_id)")
        .select("archive_id", "match_id", "event_pos")
    )
    join_keys = ["archive_id", "match_id"]
    headers = first_per_key(
        valid_elements.where("kind = 'header'"), join_keys, "source_pos"
    )
    line_pos = (
        F.row_number()
        .over(archive_window.orderBy("event_pos", F.col("kind") == "event"))
        .cast("bigint")
    )
    return events.unionByName(run_starts.join(headers, join_keys)).select(
        "archive_id",
        line_pos.alias("line_pos"),
        "kind",
        "match_id",
        "source_pos",
        "line_text",
    )


def unreadable_files(elements: DataFrame) -> DataFrame:
    """Return the missing or malformed files, with the failure reason."""
    return elements.where("reason IS NOT NULL").selectExpr(
        "archive_id", "concat(kind, 's') AS file", "reason"
    )


def skipped_elements(elements: DataFrame) -> DataFrame:
    """Return the elements of readable files that are excluded from the feed for lacking an integer match ID."""
    skipped = elements.where("reason IS NULL AND match_id IS NULL")
    file_expr = "concat(kind, 's') AS file"
    reason_expr = "'no_integer_match_id' AS reason"
    return skipped.selectExpr(
        "archive_id", file_expr, "source_pos", "line_text", reason_expr
    )
