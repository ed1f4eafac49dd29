"""Compute provisional ratings from on-time events, and restate them to include late-arriving events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.analytics.counters import MATCH_PLAYER_KEYS, count_events
from pitchside.analytics.ratings import appearances, rating_history
from pitchside.files import materialize
from pitchside.functions.events import is_late
from pitchside.jobs.backfill import RATING_HISTORY
from pitchside.operators.joins import lookup_join, prefilter_by_keys
from pitchside.season import Season
from pitchside.sources.store import Store, Table

LAST_RESTATEMENT = Table(
    "last_restatement",
    f"{RATING_HISTORY.schema}, late_events bigint, provisional_perf double, provisional_rating double",
    RATING_HISTORY.key,
)


def _score_appearances(
    season: Season, participants: DataFrame, events: DataFrame
) -> DataFrame:
    return appearances(
        participants, count_events(events, MATCH_PLAYER_KEYS), season.players
    )


def rate_provisionally(store: Store, season: Season) -> None:
    """Compute and store the season's rating history, excluding late events."""
    with store.transaction() as txn:
        scored = _score_appearances(
            season, season.participants, season.events.filter(~is_late())
        )
        performances = materialize(
            scored.select(*MATCH_PLAYER_KEYS, "team_id", "kickoff", "player_perf")
        )
        txn.replace(RATING_HISTORY, rating_history(performances))


def _rescore_late_appearances(season: Season) -> DataFrame:
    """Return the appearances that have `late_events`, with `player_perf` recomputed from all their events."""
    late_counts = materialize(
        count_events(season.events.filter(is_late()), MATCH_PLAYER_KEYS, counters=())
    )
    participants = season.participants.join(
        late_counts.withColumnRenamed("n_events", "late_events"),
        list(MATCH_PLAYER_KEYS),
    )
    scored = _score_appearances(
        season,
        participants,
        prefilter_by_keys(season.events, late_counts, MATCH_PLAYER_KEYS),
    )
    return materialize(scored.select(*MATCH_PLAYER_KEYS, "late_events", "player_perf"))


def restate_ratings(store: Store, season: Season) -> None:
    """Rescore appearances with late events and recompute the affected players' ratings.

    Only rows from each player's first affected match onward are recomputed and written.
    """
    with store.transaction() as txn:
        history = txn.read(RATING_HISTORY)
        rescored = _rescore_late_appearances(season)
        restart_points = materialize(
            history.join(rescored, list(MATCH_PLAYER_KEYS), "left_semi")
            .groupBy("player_id")
            .agg(
                F.min("match_no").alias("restart_no"),
                F.min_by("prev_rating", "match_no").alias("rating"),
            )
        )
        affected = materialize(
            lookup_join(history, restart_points.drop("rating"), ["player_id"])
            .filter("match_no >= restart_no")
            .withColumnsRenamed(
                {"player_perf": "provisional_perf", "rating": "provisional_rating"}
            )
            .drop("match_no", "prev_rating", "delta")
            .join(rescored, list(MATCH_PLAYER_KEYS), "left")
            .withColumn("player_perf", F.coalesce("player_perf", "provisional_perf"))
            .fillna({"late_events": 0})
        )
        recomputed = rating_history(affected, standing=restart_points)
        restated = recomputed.withColumn(
            "match_no", F.expr("restart_no + match_no - 1")
        )
        txn.replace(LAST_RESTATEMENT, restated, also_into=RATING_HISTORY)
