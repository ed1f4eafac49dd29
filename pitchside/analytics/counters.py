"""Event counters per player and match, and their season totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.analytics.events import with_counter_flags
from pitchside.analytics.register import filter_registered_players, player_ids
from pitchside.functions.events import (
    COUNTERS,
    event_type,
    sum_aggregates,
    count_aggregates,
)
from pitchside.functions.metrics import EFFICIENCIES, efficiencies, safe_divide

MATCH_PLAYER_KEYS = ("match_id", "player_id")

_ID_RANGE_BITS = 12

# Action share column -> the counter used as its numerator.
_ACTION_SHARE_COUNTERS = {
    "pass_share": "passes",
    "duel_share": "duels",
    "kick_share": "total_kicks",
    "shot_share": "total_shots",
    "foul_share": "mfoul",
}
STYLE_METRICS = (*EFFICIENCIES, *_ACTION_SHARE_COUNTERS)


def count_flagged_events(
    flagged_events: DataFrame, keys: Sequence[str], counters: Sequence[str] = COUNTERS
) -> DataFrame:
    """Aggregate `n_events` and the counters per key. The input must be deduplicated and have a `marks` column."""
    return flagged_events.groupBy(*keys).agg(
        F.count("*").alias("n_events"), *count_aggregates(*counters)
    )


def collect_event_sets(
    events: DataFrame, keys: Sequence[Column | str], counters: Sequence[str]
) -> DataFrame:
    """Collect events into one set per key and `id_range` bucket of 4,096 ids, bit-packing each event's id and flags.

    Sets deduplicate map-side and are bounded by the bucket size, so a hot key is split across many sets.
    """
    id_range = F.expr(f"event_id >> {_ID_RANGE_BITS} AS id_range")
    packed = F.expr(f"((event_id & {2**_ID_RANGE_BITS - 1}) << 32) | marks")
    return (
        with_counter_flags(events, counters)
        .groupBy(*keys, id_range)
        .agg(F.collect_set(packed).alias("packed"))
    )


def count_from_event_sets(
    event_sets: DataFrame, keys: Sequence[str], counters: Sequence[str]
) -> DataFrame:
    """Aggregate `n_events` and the counters per key from packed event sets."""
    return count_flagged_events(
        event_sets.selectExpr(*keys, "explode(packed) AS marks"), keys, counters
    )


def count_events(
    events: DataFrame, keys: Sequence[str], counters: Sequence[str] = COUNTERS
) -> DataFrame:
    """Aggregate `n_events` and the counters per key, counting duplicate events once.

    Deduplicating on `event_id` would shuffle every event and then need a second full shuffle to group by key,
    so events are pre-aggregated into sets instead.
    """
    return count_from_event_sets(
        collect_event_sets(events, keys, counters), keys, counters
    )


def match_counters(
    events: DataFrame, players: DataFrame, counters: Sequence[str] = COUNTERS
) -> DataFrame:
    """Compute each registered player's counters for every match in which they have an event."""
    return filter_registered_players(
        count_events(events, MATCH_PLAYER_KEYS, counters).drop("n_events"),
        players,
        sizes=events,
    )


def event_type_counts(events: DataFrame, players: DataFrame) -> DataFrame:
    """Count events and distinct players per match and event type, for registered players only."""
    per_player = count_events(
        events.select("*", event_type()),
        (*MATCH_PLAYER_KEYS, "event_type"),
        counters=(),
    )
    return (
        filter_registered_players(per_player, players, sizes=events)
        .groupBy("match_id", "event_type")
        .agg(*sum_aggregates("n_events"), F.count("*").alias("n_players"))
    )


def compute_season_metrics(events: DataFrame, players: DataFrame) -> DataFrame:
    """Compute each registered player's four efficiency ratios and action shares over the season."""
    counters = (*COUNTERS, "passes", "duels")
    totals = (
        count_events(events, MATCH_PLAYER_KEYS, counters)
        .groupBy("player_id")
        .agg(F.count("*").alias("n_matches"), *sum_aggregates(*counters))
        .join(player_ids(players), "player_id", "left_semi")
        .withColumn("n_actions", F.expr(" + ".join(_ACTION_SHARE_COUNTERS.values())))
    )
    shares = [
        safe_divide(F.col(counter), F.col("n_actions")).alias(share)
        for share, counter in _ACTION_SHARE_COUNTERS.items()
    ]
    return totals.select(
        "player_id", "n_matches", "n_actions", *efficiencies(), *shares
    )
