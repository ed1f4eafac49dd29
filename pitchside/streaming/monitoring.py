"""Streaming health metrics for the event feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.events import LATE_AFTER_SECONDS, lag_seconds
from pitchside.sources.store import Table, Transaction, build_sum_merges
from pitchside.streaming.deliveries import track_deliveries
from pitchside.streaming.job import LiveJob


class FeedLag(LiveJob):
    """Tracks feed volume, duplicates and lag for each minute of `received_at`.

    A single streaming aggregation tracks each minute at three grains: overall, per match and per event. The first
    gives the cumulative row count; the other two identify matches and events not yet seen in that minute.
    """

    output = Table(
        "feed_lag",
        """minute_start timestamp, n_rows bigint, n_events bigint, n_matches bigint, late_events bigint,
        mean_lag double, max_lag double""",
        ("minute_start",),
        (
            "max(n_rows) AS n_rows",
            *build_sum_merges("n_events", "n_matches", "late_events"),
            "try_divide(sum(mean_lag * n_events), sum(n_events)) AS mean_lag",
            "max(max_lag) AS max_lag",
        ),
    )

    def stream(self) -> DataFrame:
        with_lag = self.inputs.events().withColumn("lag", lag_seconds())
        by_grain = with_lag.selectExpr(
            "received_at",
            "lag",
            "stack(3, 'minute', 0L, 'match', match_id, 'event', event_id) AS (grain, id)",
        )
        group_keys = [F.window("received_at", "1 minute"), "grain", "id"]
        delivery_stats = track_deliveries(
            by_grain,
            group_keys,
            F.count("*").alias("deliveries"),
            F.max("lag").alias("lag"),
        )
        return delivery_stats.withColumn("minute_start", F.col("window.start")).drop(
            "window"
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        is_new_event = "grain = 'event' AND is_new"
        minute_stats = batch.groupBy("minute_start").agg(
            F.expr("max(deliveries) FILTER (WHERE grain = 'minute') AS n_rows"),
            F.expr(f"count_if({is_new_event}) AS n_events"),
            F.expr("count_if(grain = 'match' AND is_new) AS n_matches"),
            F.expr(
                f"count_if({is_new_event} AND lag > {LATE_AFTER_SECONDS}) AS late_events"
            ),
            F.expr(f"avg(lag) FILTER (WHERE {is_new_event}) AS mean_lag"),
            F.expr("max(lag) AS max_lag"),
        )
        txn.add(self.output, minute_stats)
