"""Queries that clean and flatten a stored season's registers, events and team sheets."""

from pyspark.sql import DataFrame, SparkSession

from pitchside.analytics import counters, events, feed_order, register, sheets
from pitchside.season import Season


def players_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Return one initial profile per player, with numeric nulls filled with zero."""
    return register.build_initial_profiles(Season(spark, folder).players)


def team_register(spark: SparkSession, folder: str) -> DataFrame:
    """Return one name per registered team."""
    return register.get_team_names(Season(spark, folder).teams)


def event_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the tags of registered players' events into one row per event and tag."""
    season = Season(spark, folder)
    return events.event_tags(season.events, season.players)


def known_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events included in metrics, enriched with the player's name, role and foot."""
    season = Season(spark, folder)
    return events.known_events(season.events, season.players)


def unknown_player_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events excluded from metrics because their player is missing or unregistered."""
    season = Season(spark, folder)
    return events.unknown_player_events(season.events, season.players)


def event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count events and distinct players per match and event type."""
    season = Season(spark, folder)
    return counters.event_type_counts(season.events, season.players)


def events_with_match(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each event with its match header, kickoff, minute of play and the player's team."""
    season = Season(spark, folder)
    return events.events_with_match(season.events, season.matches)


def match_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's contiguous runs of same-match events, flagging those that resume an earlier match."""
    return feed_order.find_match_boundaries(Season(spark, folder).events)


def interleaved_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the season as one numbered feed, with a header before each contiguous run of a match's events."""
    season = Season(spark, folder)
    return feed_order.interleaved_feed(season.events, season.matches)


def feed_json(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize the season's interleaved feed as JSON Lines for replay through the streaming jobs."""
    season = Season(spark, folder)
    return feed_order.serialize_feed(season.events, season.matches)


def match_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match's participants with their team, starter flag and last substitution minute."""
    participants = Season(spark, folder).participants
    return participants.select(
        "match_id", "player_id", "team_id", "kickoff", "started", "sub_minute"
    )


def match_substitutions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's substitutions in the order listed in the match header."""
    return sheets.get_substitutions(Season(spark, folder).matches)
