"""Strict parsers for text and JSON values. Input that does not exactly match the expected format yields null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

_DATE = r"\d{4}-\d\d-\d\d"
_CLOCK = r"\d\d:\d\d:\d\d"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*+)?+'


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint. Return null on overflow."""
    return _null_unless_matches(text, r"-?\d+").try_cast("bigint")


def parse_double(text: Column) -> Column:
    """Parse digits with an optional minus sign and fractional part as a double. Return null on overflow."""
    value = _null_unless_matches(text, r"-?\d+(?:\.\d+)?").try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def parse_export_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp formatted like 1999-12-17 or 1999-12-17 08:30:00. Return null if invalid."""
    midnight = F.concat(_null_unless_matches(text, _DATE), F.lit(" 00:00:00"))
    return F.concat(
        F.coalesce(midnight, _null_unless_matches(text, f"{_DATE} {_CLOCK}")),
        F.lit("Z"),
    ).try_cast("timestamp")


def parse_feed_timestamp(text: Column) -> Column:
    """A real time written like 2023-08-09T20:00:26.160Z."""
    return _null_unless_matches(text, rf"{_DATE}T{_CLOCK}\.\d{{3}}Z").try_cast(
        "timestamp"
    )


def has_valid_quotes(line: Column) -> Column:
    """Check that every quoted field in a CSV line is closed and ends at its closing quote."""
    return line.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it several times."""
    return F.get(F.transform(F.array(value), func), 0)


def parse_json_object(text: Column, *fields: str) -> Column:
    """Parse `fields` from JSON text. Return null unless it is exactly one object with no type mismatch in `fields`.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed as the middle
    element of an array, between two sentinels. The sentinels contain a hash of the text, so the input cannot forge
    them. Their `_seal` field is read as a string, which accepts any value, so the input may have a key of that name.
    """
    digest = F.xxhash64(text).cast("string")
    parts = ['{"values":[{"_seal":', digest, "},", text, ',{"_seal":', digest, "}]}"]
    schema = (
        f"values array<struct<{', '.join([*fields, '_seal: string'])}>>, fault string"
    )

    def extract_payload(wrapper: Column) -> Column:
        first, value, last = (F.get(wrapper["values"], index) for index in range(3))
        is_intact = (
            (F.size(wrapper["values"]) == 3)
            & (first["_seal"] == digest)
            & (last["_seal"] == digest)
        )
        return F.when(is_intact & wrapper["fault"].isNull(), value)

    return bind_once(
        F.from_json(F.concat(*map(F.lit, parts)), schema, _STRICT_JSON), extract_payload
    )


def json_value(text: Column) -> Column:
    """Preprocess valid JSON for level-by-level extraction with the functions below and `parse_integer`.

    Each level is read as plain text, so a type mismatch does not affect surrounding values, and duplicate keys resolve
    to the last value. Spark strips the quotes from strings, so every string is first prefixed with an underscore to
    distinguish "7" from 7 and "{}" from {}.
    """
    return F.regexp_replace(F.ltrim(text, F.lit(" \t\r\n")), _JSON_STRING, '"_$1"')


def json_fields(value: Column, *keys: str) -> Column:
    """Extract the given keys of a JSON object into a struct."""
    prefixed = F.from_json(
        F.when(value.startswith("{"), value),
        ", ".join(f"_{key} string" for key in keys),
    )
    return prefixed.cast("struct<" + ", ".join(f"{key}: string" for key in keys) + ">")


def json_entries(value: Column) -> Column:
    """Parse a JSON object into a map, keeping the last value for duplicate keys."""

    def to_deduplicated_map(entries: Column) -> Column:
        keys = entries["key"]
        unique = F.filter(
            entries,
            lambda entry, i: F.array_position(F.reverse(keys), entry["key"])
            == F.size(keys) - i,
        )
        return F.transform_keys(
            F.map_from_entries(unique),
            lambda key, _: key.substr(F.lit(2), F.length(key)),
        )

    raw_map = F.from_json(F.when(value.startswith("{"), value), "map<string, string>")
    return bind_once(F.map_entries(raw_map), to_deduplicated_map)


def json_elements(value: Column) -> Column:
    """Extract the elements of a JSON array."""
    return F.from_json(F.when(value.startswith("["), value), "array<string>")


def json_string(value: Column) -> Column:
    """Extract a JSON string, removing the underscore prefix added by `json_value`."""
    return F.when(value.startswith("_"), value.substr(F.lit(2), F.length(value)))
