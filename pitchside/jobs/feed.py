"""Generate feeds from archives, and route or ingest a raw feed into typed tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.analytics.sheets import get_first_headers, get_sheet_entries
from pitchside.files import drafting, exists, materialize
from pitchside.operators.joins import lookup_join
from pitchside.operators.picks import first_per_key
from pitchside.sources import feed
from pitchside.sources.archives import (
    parse_archives,
    build_archive_feeds,
    unreadable_files,
)
from pitchside.sources.schemas import LINES_SCHEMA
from pitchside.sources.store import Store, Table, Transaction

ROUTES = Table(
    "routes", "line_no bigint, kind string, match_id bigint, is_repeat boolean"
)
EVENT_LINES = Table("event_lines", LINES_SCHEMA)
HEADER_LINES = Table("header_lines", LINES_SCHEMA)
QUARANTINE = Table("quarantine", f"{LINES_SCHEMA}, kind string")

EVENTS = Table(
    "events",
    """event_id bigint, line_no bigint, match_id bigint, player_id bigint, event_code bigint,
    sub_event_code bigint, ts timestamp, tag_ids array<bigint>""",
)
FIRST_HEADERS = Table("first_headers", feed.TYPED_HEADER, found_by=("match_id",))
TEAM_SHEETS = Table(
    "team_sheets",
    """match_id bigint, team_id bigint, entry_kind string, entry_no bigint, line_no bigint,
    player_id bigint, player_out bigint, sub_minute bigint""",
)


def _checksum(lines: DataFrame) -> tuple:
    return tuple(
        lines.selectExpr(
            "count(*)", "sum(CAST(xxhash64(archive_id, line_text) AS decimal(38)))"
        ).first()
    )


def write_feeds(archives: DataFrame, folder: str) -> DataFrame:
    """Write each archive's feed as JSON lines to `<folder>/feeds/archive_id=<id>/`, and return the lines.

    Unreadable files are listed in `<folder>/unreadable_files/`. Each output is published only when complete, so the
    job is safe to rerun, even after a partial run. Raises FileExistsError rather than overwriting feeds that differ.
    """
    spark = archives.sparkSession
    feeds_path = f"{folder}/feeds"
    report_path = f"{folder}/unreadable_files"
    elements = materialize(parse_archives(archives))
    lines = materialize(build_archive_feeds(elements))
    if not exists(spark, feeds_path):
        with drafting(spark, feeds_path) as staging_path:
            sorted_lines = lines.repartition("archive_id").sortWithinPartitions(
                "archive_id", "line_pos"
            )
            sorted_lines.select("archive_id", "line_text").write.partitionBy(
                "archive_id"
            ).text(staging_path)
    elif _checksum(
        spark.read.schema("line_text string, archive_id bigint").text(feeds_path)
    ) != _checksum(lines):
        raise FileExistsError(f"{feeds_path} holds the feeds of other archives.")
    if not exists(spark, report_path):
        with drafting(spark, report_path) as staging_path:
            unreadable_files(elements).write.json(staging_path)
    return lines


def route_lines(store: Store, lines: DataFrame) -> None:
    """Route feed lines, unchanged, to the event, header and quarantine tables, and record each line's route."""
    with store.transaction() as txn:
        classified = materialize(feed.classify_lines(lines), "kind")
        duplicate_keys = (
            classified.filter("record_id IS NOT NULL")
            .groupBy("kind", "record_id")
            .agg(F.min("line_no").alias("first_line"), F.count("*").alias("sendings"))
            .filter("sendings > 1")
        )
        routes = lookup_join(
            classified.drop("line_text"), duplicate_keys, ["kind", "record_id"], "left"
        )
        txn.replace(
            ROUTES,
            routes.withColumn("is_repeat", F.expr("(line_no > first_line) IS TRUE")),
        )
        txn.replace(EVENT_LINES, classified.filter("kind = 'event'"))
        txn.replace(HEADER_LINES, classified.filter("kind = 'header'"))
        txn.replace(
            QUARANTINE,
            classified.filter("kind IN ('malformed', 'bad_event', 'bad_header')"),
        )


def ingest_events(store: Store, lines: DataFrame) -> None:
    """Deduplicate events by ID, keeping the first line, and append those not already in the event table."""
    with store.transaction() as txn:
        events = first_per_key(feed.parse_event_lines(lines), ["event_id"], "line_no")
        if txn.has(EVENTS):
            events = materialize(events)
            events = events.join(
                txn.read_matching(EVENTS, events.select("event_id")),
                "event_id",
                "left_anti",
            )
        txn.add(EVENTS, events)


def add_first_headers(txn: Transaction, headers: DataFrame) -> DataFrame:
    """Store and return the first header of each new match, even if it lists no players."""
    existing = txn.read_matching(FIRST_HEADERS, headers.select("match_id"))
    return txn.add(
        FIRST_HEADERS,
        get_first_headers(headers).join(existing, "match_id", "left_anti"),
    )


def ingest_headers(store: Store, lines: DataFrame) -> None:
    """Append the line-ups and substitutions of each new match to the team-sheet table."""
    with store.transaction() as txn:
        new_matches = add_first_headers(
            txn, materialize(feed.parse_header_lines(lines))
        )
        txn.add(
            TEAM_SHEETS,
            get_sheet_entries(new_matches).withColumnRenamed("header_no", "line_no"),
        )
