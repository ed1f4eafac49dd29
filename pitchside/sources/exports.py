"""Parse the player and club CSV exports from numbered lines (`line_no`, `line_text`)."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions import parsing
from pitchside.operators.picks import first_per_key
from pitchside.sources.schemas import build_uniform_ddl

HEADER_ID = "Id"

# Only commas and quotes are special within a line. Other special characters are set to Unicode noncharacters.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "lineSep": "\uffff",
    "charToEscapeQuoteEscaping": "\ufffe",
}


def _cast_field(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return F.nullif(text, F.lit(""))
    if data_type == "timestamp":
        return parsing.parse_export_timestamp(text)
    return F.coalesce(
        (
            parsing.parse_double(text)
            if data_type == "double"
            else parsing.parse_integer(text)
        ),
        F.lit(0),
    )


def parse_export(
    lines: DataFrame, fields: Mapping[str, str], id_field: str
) -> DataFrame:
    """Parse each line into a record of `fields`, skipping empty lines and header rows.

    Fields are read as strings and cast individually, so an invalid field does not invalidate its line: it becomes
    0 if numeric and null otherwise. `reason` holds the rejection reason for an invalid line and is null otherwise.
    """
    record = F.from_csv("line_text", build_uniform_ddl(fields, "string"), _CSV_OPTIONS)
    raw_records = lines.filter("line_text != ''").select(
        "line_no", "line_text", F.inline(F.array(record))
    )
    reason = F.when(
        ~parsing.has_valid_quotes(F.col("line_text")), "broken_quotes"
    ).when(parsing.parse_integer(F.col(id_field)).isNull(), "no_integer_id")
    return raw_records.filter(~F.col(id_field).eqNullSafe(HEADER_ID)).select(
        "line_no",
        F.when(reason.isNotNull(), F.col("line_text")).alias("line_text"),
        reason.alias("reason"),
        *[
            _cast_field(F.col(name), data_type).alias(name)
            for name, data_type in fields.items()
        ],
    )


def accepted_records(parsed: DataFrame, id_field: str) -> DataFrame:
    """Return the valid records, deduplicated by ID to keep the first valid line."""
    valid_records = parsed.filter("reason IS NULL").drop("line_text", "reason")
    return first_per_key(valid_records, [id_field], "line_no").drop("line_no")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their original text and rejection reason."""
    return parsed.filter("reason IS NOT NULL").select("line_no", "line_text", "reason")
