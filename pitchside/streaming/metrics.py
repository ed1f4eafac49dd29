"""Streaming jobs that compute counters and ratios from the raw feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.analytics import running
from pitchside.analytics.career import PASS_COUNTS
from pitchside.analytics.counters import MATCH_PLAYER_KEYS, count_flagged_events
from pitchside.analytics.register import filter_registered_players, with_profile
from pitchside.functions.events import COUNTERS, PASS, flag_condition, sum_aggregates
from pitchside.functions.metrics import EFFICIENCIES, efficiencies
from pitchside.sources.schemas import build_uniform_ddl
from pitchside.sources.store import Table, Transaction
from pitchside.streaming.deliveries import deduplicate_feed_events
from pitchside.streaming.job import LiveJob, merge_aggregates

_TRACKED_METRICS = (
    running.PASS_ACCURACY,
    running.DUEL_EFFICIENCY,
    running.FREE_KICK_EFFICIENCY,
)
_TRACKED_COUNTERS = {
    name: counter
    for metric in _TRACKED_METRICS
    for name, counter in metric.counts.items()
}
# `scope` is the match ID for duels and free kicks, and 0 for passes, which are counted over the whole career.
_RUNNING_COUNTS_KEY = ("player_id", "event_code", "scope")

MATCH_METRICS = Table(
    "match_metrics",
    f"{build_uniform_ddl((*MATCH_PLAYER_KEYS, *COUNTERS), 'bigint')}, {build_uniform_ddl(EFFICIENCIES, 'double')}",
    MATCH_PLAYER_KEYS,
    found_by=("match_id",),
)
RUNNING_METRICS = Table(
    "running_metrics",
    "event_id bigint, line_no bigint, match_id bigint, player_id bigint, metric string, metric_value double",
)
_RUNNING_COUNTS = Table(
    "running_counts",
    build_uniform_ddl(
        (
            *_RUNNING_COUNTS_KEY,
            *_TRACKED_COUNTERS,
            *[f"earlier_{name}" for name in _TRACKED_COUNTERS],
        ),
        "bigint",
    ),
    _RUNNING_COUNTS_KEY,
    found_by=("player_id", "scope"),
)


def update_match_metrics(
    txn: Transaction, events: DataFrame, players: DataFrame
) -> None:
    """Upsert each registered player's match counters and ratios from new flagged events."""
    batch_counts = filter_registered_players(
        count_flagged_events(events, MATCH_PLAYER_KEYS), players, sizes=events
    )
    txn.add(
        MATCH_METRICS,
        merge_aggregates(
            txn, MATCH_METRICS, batch_counts, sum_aggregates(*COUNTERS)
        ).select("*", *efficiencies()),
    )


def _update_running_counts(
    txn: Transaction, events: DataFrame, players: DataFrame
) -> DataFrame:
    """Return the running counts for each key in `events`, both before and after applying the events."""
    increments = events.groupBy(*_RUNNING_COUNTS_KEY).agg(
        *[
            F.expr(f"count_if({flag_condition(counter)}) AS raised_{name}")
            for name, counter in _TRACKED_COUNTERS.items()
        ]
    )
    stored_counts = txn.read_matching(
        _RUNNING_COUNTS, events.select(*_RUNNING_COUNTS_KEY)
    ).selectExpr(*_RUNNING_COUNTS_KEY, "struct(*) AS stored")
    return (
        with_profile(increments, players, *PASS_COUNTS, sizes=events)
        .join(stored_counts, list(_RUNNING_COUNTS_KEY), "left")
        .selectExpr(
            *increments.columns,
            *[
                f"coalesce(stored.{name}, {name if name in PASS_COUNTS else 0}, 0) AS earlier_{name}"
                for name in _TRACKED_COUNTERS
            ],
        )
        .selectExpr(
            "*",
            *[
                f"earlier_{name} + raised_{name} AS {name}"
                for name in _TRACKED_COUNTERS
            ],
        )
    )


def append_running_metrics(
    txn: Transaction, events: DataFrame, players: DataFrame
) -> None:
    """Append the player's running ratio after each pass, duel and free kick in the new flagged events."""
    events = events.filter(
        F.col("event_code").isin([metric.event_code for metric in _TRACKED_METRICS])
    ).withColumn("scope", F.expr(f"IF(event_code = {PASS}, 0, match_id)"))
    updated_counts = txn.add(
        _RUNNING_COUNTS, _update_running_counts(txn, events, players)
    )
    prior_counts = updated_counts.selectExpr(
        *_RUNNING_COUNTS_KEY,
        *[f"earlier_{name} AS {name}" for name in _TRACKED_COUNTERS],
    )
    with_counts = running.with_running_counts(
        events,
        prior_counts,
        _RUNNING_COUNTS_KEY,
        ["line_no"],
        _TRACKED_COUNTERS,
        sizes=events,
    )
    metric_exprs = [
        F.when(
            F.col("event_code") == metric.event_code,
            F.struct(
                F.lit(metric.name).alias("metric"), metric.value().alias("metric_value")
            ),
        )
        for metric in _TRACKED_METRICS
    ]
    txn.add(
        RUNNING_METRICS,
        with_counts.withColumn("reading", F.coalesce(*metric_exprs)).select(
            "*", "reading.*"
        ),
    )


class MatchMetrics(LiveJob):
    """Maintains per-match counters and ratios for each registered player."""

    output = MATCH_METRICS

    def stream(self) -> DataFrame:
        return deduplicate_feed_events(self.inputs.lines())

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        update_match_metrics(txn, batch, self.players)


class RunningMetrics(LiveJob):
    """Appends the player's running ratio after every pass, duel and free kick. Lines must arrive in `line_no` order."""

    output = RUNNING_METRICS

    def stream(self) -> DataFrame:
        return deduplicate_feed_events(self.inputs.lines())

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        append_running_metrics(txn, batch, self.players)
