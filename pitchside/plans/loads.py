"""Queries that run a batch load from a stored season into new tables under the shared checkpoint folder.

To persist tables across runs, call the functions in `pitchside.jobs` with your own store.
"""

from pyspark.sql import DataFrame, SparkSession

from pitchside.files import new_scratch_path
from pitchside.jobs import backfill, deliveries, exports, feed, monthly, restate
from pitchside.season import Season
from pitchside.sources.schemas import CAREER_STAT_COLUMNS
from pitchside.sources.store import Store
from pitchside.sources.tables import read_table


def _new_store(spark: SparkSession) -> Store:
    return Store(spark, new_scratch_path(spark, "store"))


def load_player_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Load the player CSV export, quarantining invalid lines, and return the profile table."""
    store = _new_store(spark)
    exports.load_players(store, read_table(spark, folder, "player_csv"))
    return store.read(exports.PROFILES)


def load_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Load the team CSV export, quarantining invalid lines, and return the team table."""
    store = _new_store(spark)
    exports.load_teams(store, read_table(spark, folder, "team_csv"))
    return store.read(exports.TEAMS)


def merge_player_export(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the player export into the register's profiles and return each profile with its merge action."""
    store = _new_store(spark)
    exports.load_register(store, read_table(spark, folder, "players"))
    exports.merge_players(store, read_table(spark, folder, "player_csv"))
    return exports.build_merge_report(store)


def produce_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a JSON Lines feed per archive, with a header before each contiguous run of a match's events."""
    return feed.write_feeds(
        read_table(spark, folder, "feed_archives"), new_scratch_path(spark, "feeds")
    )


def route_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Route each raw feed line and return its destination (event, header or quarantine) and duplicate flag."""
    store = _new_store(spark)
    feed.route_lines(store, read_table(spark, folder, "feed_lines"))
    return store.read(feed.ROUTES)


def ingest_feed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw feed and return the typed, deduplicated event table with flattened tags."""
    store = _new_store(spark)
    feed.ingest_events(store, read_table(spark, folder, "feed_lines"))
    return store.read(feed.EVENTS)


def ingest_feed_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each match's first header from the raw feed and return the line-ups and substitutions."""
    store = _new_store(spark)
    feed.ingest_headers(store, read_table(spark, folder, "feed_lines"))
    return store.read(feed.TEAM_SHEETS)


def season_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the counter, performance, rating, profile and chemistry tables and return a per-player summary."""
    store = _new_store(spark)
    backfill.rebuild_season(store, Season(spark, folder))
    return backfill.build_season_summary(store)


def import_season(spark: SparkSession, folder: str) -> DataFrame:
    """Import the raw feed into the event and header tables and return a per-match summary."""
    store = _new_store(spark)
    deliveries.import_feed(store, read_table(spark, folder, "feed_lines"))
    return deliveries.build_import_summary(Season(spark, store.folder))


def backfill_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the season and result tables from CSV exports and JSON archives only; return a per-player summary."""
    store = _new_store(spark)
    sources = [
        read_table(spark, folder, name)
        for name in ("player_csv", "team_csv", "feed_archives")
    ]
    deliveries.backfill_deliveries(store, *sources)
    return deliveries.build_delivery_summary(store)


def merge_career_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Load events incrementally by month received and return the player career versions written by each load."""
    store = _new_store(spark)
    monthly.load_career_months(store, Season(spark, folder))
    return store.read(monthly.CAREER_VERSIONS).select(
        "player_id", "load_month", "new_events", *CAREER_STAT_COLUMNS
    )


def merge_chemistry_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Load matches incrementally by month and return the chemistry change for each player pair in each load."""
    store = _new_store(spark)
    monthly.load_chemistry_months(store, Season(spark, folder))
    return store.read(monthly.CHEMISTRY_VERSIONS).selectExpr(
        "load_month",
        "p1",
        "p2",
        "new_meetings AS meetings",
        "IF(meetings = new_meetings, 'inserted', 'updated') AS merge_action",
        "chemistry_before",
        "chemistry",
    )


def restate_late_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Restate ratings affected by late-arriving events and return the provisional and corrected values."""
    store = _new_store(spark)
    season = Season(spark, folder)
    restate.rate_provisionally(store, season)
    restate.restate_ratings(store, season)
    return store.read(restate.LAST_RESTATEMENT).select(
        "match_id",
        "player_id",
        "late_events",
        "provisional_perf",
        "player_perf",
        "provisional_rating",
        "rating",
    )
