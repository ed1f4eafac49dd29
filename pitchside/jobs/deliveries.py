"""Ingest raw provider files into a season that every batch query can read.

The tables are committed to a store, whose folder then serves as the season folder. Each run overwrites them
atomically, so it is safe to rerun, even after an interruption.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchside.analytics.ratings import get_latest_ratings
from pitchside.analytics.register import with_team_name
from pitchside.analytics.sheets import get_first_headers, get_substitutions
from pitchside.files import materialize
from pitchside.functions.events import sum_aggregates
from pitchside.jobs.backfill import (
    RATED_PROFILES,
    RATING_HISTORY,
    replace_results,
    build_season_summary,
)
from pitchside.jobs.exports import REJECTED_PLAYER_LINES, REJECTED_TEAM_LINES
from pitchside.operators.joins import lookup_join
from pitchside.operators.picks import first_per_key
from pitchside.operators.scan import OrderedGroups, RunningSum
from pitchside.season import Season
from pitchside.sources.archives import (
    parse_archives,
    build_archive_feeds,
    skipped_elements,
    unreadable_files,
)
from pitchside.sources.exports import parse_export, rejected_lines
from pitchside.sources.feed import parse_header_lines, parse_lines
from pitchside.sources.schemas import (
    LINES_SCHEMA,
    PROFILE_COLUMN_TYPES,
    TABLE_SCHEMAS,
    TEAM_COLUMN_TYPES,
)
from pitchside.sources.store import Store, Table, Transaction
from pitchside.sources.tables import build_import_table

REJECTED_FEED_LINES = Table("rejected_feed_lines", f"{LINES_SCHEMA}, reason string")
UNREADABLE_FILES = Table(
    "unreadable_files", "archive_id bigint, file string, reason string"
)
SKIPPED_ELEMENTS = Table(
    "skipped_elements",
    "archive_id bigint, file string, source_pos bigint, line_text string, reason string",
)

_DEFAULT_TIMESTAMP = "timestamp_seconds(0)"
_REJECT_REASON_EXPR = """CASE
    WHEN kind IN ('malformed', 'bad_event', 'bad_header') THEN kind
    WHEN kind = 'event' AND try_cast(event_code AS int) IS NULL THEN 'oversized_event_code' END"""


def _normalize_headers(lines: DataFrame) -> DataFrame:
    teams = F.col("teams_data").try_cast(
        StructType.fromDDL(TABLE_SCHEMAS["match_headers"])["teams_data"].dataType
    )
    return parse_header_lines(lines).withColumns(
        {
            "kickoff": F.expr(f"coalesce(kickoff, {_DEFAULT_TIMESTAMP})"),
            "teams_data": teams,
        }
    )


def _normalize_events(parsed: DataFrame, headers: DataFrame) -> DataFrame:
    # Deduplicate before filtering, so a later duplicate cannot replace a first line rejected for its event code.
    deduplicated = first_per_key(
        parsed.drop("line_text", "kind", "reason"), ["event_id"], "line_no"
    )
    kickoffs = get_first_headers(headers.drop("teams_data"))
    valid_events = deduplicated.filter("try_cast(event_code AS int) IS NOT NULL")
    with_kickoff = lookup_join(
        valid_events, kickoffs, ["match_id"], "left", sizes=parsed
    )
    return with_kickoff.withColumn(
        "ts", F.expr(f"coalesce(ts, kickoff, {_DEFAULT_TIMESTAMP})")
    ).selectExpr(
        "event_id",
        "line_no AS seq",
        "match_id",
        "player_id",
        "try_cast(event_code AS int) AS event_code",
        "try_cast(sub_event_code AS int) AS sub_event_code",
        "transform(tag_ids, id -> named_struct('id', try_cast(id AS int))) AS tags",
        "ts",
        "ts AS received_at",
    )


def _replace_matches(txn: Transaction, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write the feed's events, headers and rejected lines. Return `(events, headers)`. Event lines are parsed once."""
    validated = parse_lines(lines).withColumn("reason", F.expr(_REJECT_REASON_EXPR))
    retained_text = F.expr("IF(kind = 'header' OR reason IS NOT NULL, line_text, NULL)")
    parsed = materialize(validated.withColumn("line_text", retained_text))
    txn.replace(REJECTED_FEED_LINES, parsed.filter("reason IS NOT NULL"))
    headers = txn.replace(
        build_import_table("match_headers"),
        _normalize_headers(parsed.filter("kind = 'header'")),
    )
    return (
        txn.replace(
            build_import_table("match_events"),
            _normalize_events(parsed.filter("kind = 'event'"), headers),
        ),
        headers,
    )


def import_feed(store: Store, lines: DataFrame) -> None:
    """Overwrite the season's `match_events` and `match_headers` tables from a raw feed.

    Events are deduplicated by ID, keeping the first line; duplicate headers are retained. Missing, wrongly typed or
    out-of-range values become null. A missing kickoff defaults to the Unix epoch, and a missing event timestamp
    defaults to kickoff. Invalid lines are stored unchanged in `rejected_feed_lines` with a rejection reason.
    """
    with store.transaction() as txn:
        _replace_matches(txn, lines)


def build_import_summary(season: Season) -> DataFrame:
    """Return record counts by type, kickoff and first event time for each match that has an event or a header."""
    parts = [
        season.events.selectExpr(
            "match_id", "1 AS n_events", "size(tags) AS n_tags", "ts"
        ),
        season.headers.selectExpr("match_id", "1 AS n_headers", "header_no", "kickoff"),
        season.participants.selectExpr("match_id", "1 AS n_participants"),
        get_substitutions(season.matches).selectExpr(
            "match_id", "1 AS n_substitutions"
        ),
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    counts = sum_aggregates(
        "n_events", "n_tags", "n_headers", "n_participants", "n_substitutions"
    )
    kickoff = F.min_by("kickoff", "header_no").alias("kickoff")
    return combined.groupBy("match_id").agg(
        kickoff, *counts, F.min("ts").alias("first_ts")
    )


def _replace_register(
    txn: Transaction,
    table_name: str,
    lines: DataFrame,
    fields: Mapping[str, str],
    id_field: str,
    reject_table: Table,
) -> DataFrame:
    parsed = materialize(parse_export(lines, fields, id_field))
    txn.replace(reject_table, rejected_lines(parsed))
    valid_records = parsed.filter("reason IS NULL").selectExpr(
        "line_no AS row_no", *fields
    )
    return txn.replace(
        build_import_table(table_name),
        first_per_key(valid_records, [id_field], "row_no"),
    )


def _concatenate_feeds(feeds: DataFrame) -> DataFrame:
    """Concatenate the archive feeds in `archive_id` order and assign global line numbers."""
    line_counts = materialize(feeds.groupBy("archive_id").count())
    offsets = (
        OrderedGroups.whole(line_counts, ["archive_id"])
        .scan(earlier=RunningSum("count", inclusive=False))
        .rows()
    )
    return lookup_join(feeds, offsets, ["archive_id"]).selectExpr(
        "earlier + line_pos AS line_no", "line_text"
    )


def backfill_deliveries(
    store: Store, player_lines: DataFrame, team_lines: DataFrame, archives: DataFrame
) -> None:
    """Build a full season and its result tables from the two CSV exports and the JSON archives, in one commit.

    Events are deduplicated across all archives. Invalid input does not fail the run: bad files are logged in
    `unreadable_files`, and bad records in `skipped_elements` and the three `rejected_*` tables, each with a reason.
    """
    season = Season(store.spark, store.folder)
    with store.transaction() as txn:
        season.players = _replace_register(
            txn,
            "players",
            player_lines,
            PROFILE_COLUMN_TYPES,
            "player_id",
            REJECTED_PLAYER_LINES,
        )
        _replace_register(
            txn, "teams", team_lines, TEAM_COLUMN_TYPES, "team_id", REJECTED_TEAM_LINES
        )
        elements = materialize(parse_archives(archives))
        txn.replace(UNREADABLE_FILES, unreadable_files(elements))
        txn.replace(SKIPPED_ELEMENTS, skipped_elements(elements))
        season.events, season.headers = _replace_matches(
            txn, _concatenate_feeds(materialize(build_archive_feeds(elements)))
        )
        replace_results(txn, season)


def build_delivery_summary(store: Store) -> DataFrame:
    """Enrich the output of `build_season_summary` with each player's name and latest team."""
    summary = build_season_summary(store)
    names = store.read(RATED_PROFILES).select("player_id", "player_name")
    latest_teams = get_latest_ratings(store.read(RATING_HISTORY)).select(
        "player_id", "team_id"
    )
    players = names.join(
        with_team_name(latest_teams, store.read(build_import_table("teams"))),
        "player_id",
        "left",
    )
    return players.join(summary, "player_id")
