"""Deduplicate events across micro-batches and restarts so that each is counted once.

This uses streaming aggregations instead of `dropDuplicates` for two reasons. Map-side aggregation combines
duplicates, so a heavily duplicated event cannot overload one task. And when duplicates differ, the first is kept
rather than an arbitrary one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.analytics.counters import (
    MATCH_PLAYER_KEYS,
    count_from_event_sets,
    collect_event_sets,
)
from pitchside.analytics.events import with_counter_flags
from pitchside.sources.feed import parse_event_lines
from pitchside.sources.schemas import build_uniform_ddl
from pitchside.sources.store import Table, Transaction


def track_deliveries(
    stream: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate by key. Update mode emits each key in the micro-batch, with `is_new` true on its first appearance."""
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    return timestamped.groupBy(*keys).agg(
        *aggregates, F.expr("min(_batch_time) = max(_batch_time) AS is_new")
    )


def deduplicate_event_stream(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit `event_id`, `received_at` and `columns` once per stored event, in the first micro-batch that contains it.

    Duplicates have the same `received_at`, so a watermark on that column lets Spark evict older IDs from state.
    """
    aggregates = [F.expr(f"min({name}) AS {name}") for name in columns]
    return (
        track_deliveries(events, ["event_id", "received_at"], *aggregates)
        .filter("is_new")
        .drop("is_new")
    )


def deduplicate_feed_events(lines: DataFrame) -> DataFrame:
    """Deduplicate raw feed events by ID, keeping the values and counter flags from the first line with each ID."""
    first_values = [
        F.expr(f"min_by({name}, line_no) AS {name}")
        for name in (*MATCH_PLAYER_KEYS, "event_code", "marks")
    ]
    tracked = track_deliveries(
        with_counter_flags(parse_event_lines(lines)),
        ["event_id"],
        F.min("line_no").alias("line_no"),
        *first_values,
    )
    return tracked.filter("is_new").drop("is_new")


@dataclass(frozen=True)
class LiveCounters:
    """Streaming counters per integer key, for jobs that only need aggregates and can avoid per-event state entries.

    State holds the bounded sets from `collect_event_sets`, also grouped by day received so a watermark can evict them.
    """

    keys: tuple[str, ...]
    counters: tuple[str, ...]

    @property
    def table(self) -> Table:
        """The table holding each event set's counts as of the last micro-batch that updated it."""
        key = (*self.keys, "day", "id_range")
        return Table(
            "set_counts",
            build_uniform_ddl((*key, "n_events", *self.counters), "bigint"),
            key,
            found_by=self.keys[:1],
        )

    def sets(self, events: DataFrame) -> DataFrame:
        """Aggregate events into sets, dropping those with a null key. Update mode emits each updated set in full."""
        group_keys = [*self.keys, F.window("received_at", "1 day")]
        event_sets = collect_event_sets(
            events.dropna(subset=self.keys), group_keys, self.counters
        )
        return event_sets.withColumn("day", F.unix_seconds("window.start")).drop(
            "window"
        )

    def advance(self, event_sets: DataFrame, transaction: Transaction) -> DataFrame:
        """Upsert the counts for a micro-batch's event sets and return rows that sum to each key's delta."""
        old_counts = transaction.read_matching(
            self.table, event_sets.select(*self.table.key)
        )
        new_counts = transaction.add(
            self.table, count_from_event_sets(event_sets, self.table.key, self.counters)
        )
        return new_counts.unionByName(
            old_counts.withColumns(
                {name: -F.col(name) for name in ("n_events", *self.counters)}
            )
        )
