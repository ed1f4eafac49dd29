"""Event-level tables. Rows with the same `event_id` are duplicates and are counted once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.analytics.register import (
    filter_registered_players,
    player_ids,
    with_profile,
)
from pitchside.analytics.sheets import rosters
from pitchside.functions.events import ALL_COUNTERS, counter_flags
from pitchside.functions.utc import minutes_between
from pitchside.operators.joins import lookup_join

_BASE_EVENT_COLUMNS = ("event_id", "match_id", "player_id", "event_code", "ts")


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select distinct rows of `event_id` and `columns`. Duplicates are combined map-side, before the shuffle."""
    return events.select("event_id", *columns).distinct()


def with_counter_flags(
    events: DataFrame, counters: Sequence[str] = ALL_COUNTERS
) -> DataFrame:
    """Add the `marks` bitmask of counter flags to events with either nested `tags` or flattened `tag_ids`."""
    flattened = (
        events
        if "tag_ids" in events.columns
        else events.withColumn("tag_ids", F.col("tags.id"))
    )
    return flattened.select("*", counter_flags(counters))


def event_tags(events: DataFrame, players: DataFrame) -> DataFrame:
    """Explode registered players' events into one row per distinct tag, with the tag's first position (1-based)."""
    event_tags = (
        events.selectExpr("*", "posexplode(tags.id) AS (position, tag_id)")
        .filter("tag_id IS NOT NULL")
        .groupBy("event_id", "tag_id", "match_id", "player_id", "event_code")
        .agg(F.expr("min(position) + 1 AS tag_pos"))
    )
    return filter_registered_players(event_tags, players, sizes=events)


def known_events(events: DataFrame, players: DataFrame) -> DataFrame:
    """Return registered players' events, enriched with name, role and foot."""
    distinct_events = events.select(*_BASE_EVENT_COLUMNS).distinct()
    return with_profile(
        distinct_events, players, "player_name", "player_role", "foot", sizes=events
    )


def unknown_player_events(events: DataFrame, players: DataFrame) -> DataFrame:
    """Return events excluded from the metrics because the player is null or unregistered, with the reason."""
    distinct_events = events.select(*_BASE_EVENT_COLUMNS).distinct()
    unmatched_events = lookup_join(
        distinct_events, player_ids(players), ["player_id"], "left_anti", sizes=events
    )
    return unmatched_events.selectExpr(
        *_BASE_EVENT_COLUMNS,
        "IF(player_id IS NULL, 'no_player', 'no_profile') AS reason"
    )


def events_with_match(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Enrich each event with its match header, match minute and player's team, where available."""
    enriched = lookup_join(
        deduplicate_events(events, "match_id", "player_id", "ts"),
        rosters(matches),
        ["match_id"],
        "left",
        sizes=events,
    )
    return enriched.select(
        "event_id",
        "match_id",
        "player_id",
        "header_no",
        "kickoff",
        minutes_between("kickoff", "ts").alias("match_minute"),
        F.expr("team_of[player_id] AS team_id"),
    )
