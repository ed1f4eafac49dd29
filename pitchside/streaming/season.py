"""Streaming jobs that keep several tables consistent by parsing the raw feed once and committing once per batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.files import materialize
from pitchside.functions.metrics import INITIAL_RATING
from pitchside.jobs import backfill
from pitchside.jobs.backfill import PAIR_CHEMISTRY, RATED_PROFILES, SUMMARY_METRICS
from pitchside.jobs.monthly import RATINGS
from pitchside.operators.joins import lookup_join
from pitchside.season import Season
from pitchside.sources.store import Store, Table, Transaction
from pitchside.streaming.metrics import (
    MATCH_METRICS,
    RUNNING_METRICS,
    append_running_metrics,
    update_match_metrics,
)
from pitchside.streaming.ratings import (
    LIVE_CHEMISTRY,
    MATCH_RATINGS,
    Chemistry,
    PlayerProfiles,
    merge_chemistry,
)

OPENING_RATINGS = Table("opening_ratings", RATINGS.schema, found_by=RATINGS.found_by)

# Each row is a bitmap over 64 consecutive event IDs, with a bit set for each backfilled ID.
BACKFILLED_EVENT_RANGES = Table(
    "backfilled_event_ranges", "id_range bigint, known bigint", found_by=("id_range",)
)

_ID_RANGE = "shiftright(event_id, 6) AS id_range"
_ID_BIT = "shiftleft(1L, int(event_id & 63))"
# Legacy format: older stores hold the same IDs as one row each.
_BACKFILLED_EVENT_IDS = Table(
    "backfilled_events", "event_id bigint", found_by=("event_id",)
)
_BACKFILLED_MATCHES = Table(
    "backfilled_matches", "match_id bigint", found_by=("match_id",)
)


def _build_live_summary(store: Store) -> DataFrame:
    return backfill.build_player_summary(
        store.read(RATED_PROFILES),
        store.read(MATCH_RATINGS),
        store.read(LIVE_CHEMISTRY),
    )


def _build_event_id_bitmaps(events: DataFrame) -> DataFrame:
    return events.groupBy(F.expr(_ID_RANGE)).agg(F.expr(f"bit_or({_ID_BIT}) AS known"))


class LiveSeason(PlayerProfiles, Chemistry):
    """Maintains match metrics, running ratios, match ratings, profiles and chemistry, all at the same feed offset."""

    def on_events(self, events: DataFrame, txn: Transaction) -> None:
        super().on_events(events, txn)
        update_match_metrics(txn, events, self.players)
        append_running_metrics(txn, events, self.players)

    def result(self) -> DataFrame:
        """Return one row per player summarising the five tables."""
        summary = _build_live_summary(self.store)
        match_aggs = F.count("*").alias("active_matches"), F.sum("total_shots").alias(
            "total_shots"
        )
        match_totals = (
            self.store.read(MATCH_METRICS).groupBy("player_id").agg(*match_aggs)
        )
        running_metric_counts = (
            self.store.read(RUNNING_METRICS)
            .groupBy("player_id")
            .agg(F.count("*").alias("n_running"))
        )
        count_cols = ["active_matches", "total_shots", "n_running"]
        joined = (
            summary.join(match_totals, "player_id", "left")
            .join(running_metric_counts, "player_id", "left")
            .fillna(0, count_cols)
        )
        return joined.select(
            "player_id",
            *SUMMARY_METRICS,
            "rating",
            *count_cols,
            "n_matches",
            "mean_perf",
            "partners",
            "mean_chemistry",
        )


class PostBackfillSeason(PlayerProfiles, Chemistry):
    """Incrementally updates backfilled profiles, ratings and chemistry, running the backfill if the store has none.

    The entire feed is treated as later than the stored season. To avoid double counting, events and headers are
    skipped if their IDs were already in the season when the job first started.
    """

    def prepare(self) -> None:
        if not self.store.has(OPENING_RATINGS):
            season = Season(self.inputs.spark, self.inputs.folder)
            if not self.store.has(PAIR_CHEMISTRY):
                backfill.rebuild_season(self.store, season)
            with self.store.transaction() as txn:
                txn.replace(
                    RATINGS, txn.read(RATED_PROFILES), also_into=OPENING_RATINGS
                )
                txn.clear(LIVE_CHEMISTRY)
                merge_chemistry(txn, txn.read(PAIR_CHEMISTRY))
                txn.add(BACKFILLED_EVENT_RANGES, _build_event_id_bitmaps(season.events))
                txn.add(
                    _BACKFILLED_MATCHES, season.headers.select("match_id").distinct()
                )
                txn.progress[backfill.CONTINUED_BY_STREAMING] = True
        elif not self.store.has(BACKFILLED_EVENT_RANGES):
            with self.store.transaction() as txn:
                txn.add(
                    BACKFILLED_EVENT_RANGES,
                    _build_event_id_bitmaps(txn.read(_BACKFILLED_EVENT_IDS)),
                )
        super().prepare()

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        def join_backfilled(df: DataFrame, lookup_table: Table, how: str) -> DataFrame:
            join_keys = list(lookup_table.found_by)
            return lookup_join(
                df,
                txn.read_matching(lookup_table, df.select(join_keys)),
                join_keys,
                how,
            )

        with_bitmap = join_backfilled(
            batch.filter("header_no IS NULL").selectExpr("*", _ID_RANGE),
            BACKFILLED_EVENT_RANGES,
            "left",
        )
        new_events = with_bitmap.filter(f"coalesce(known & {_ID_BIT}, 0) = 0").select(
            *batch.columns
        )
        new_headers = join_backfilled(
            batch.filter("header_no IS NOT NULL"), _BACKFILLED_MATCHES, "left_anti"
        )
        super().apply(materialize(new_events.unionByName(new_headers)), txn)

    def result(self) -> DataFrame:
        """Return one row per player with their rating as of the backfill and their current rating and metrics."""
        opening_ratings = self.store.read(OPENING_RATINGS).withColumnRenamed(
            "rating", "opening_rating"
        )
        summary = (
            _build_live_summary(self.store)
            .join(opening_ratings, "player_id", "left")
            .fillna({"opening_rating": INITIAL_RATING})
        )
        return summary.selectExpr(
            "player_id",
            "opening_rating",
            "n_matches AS live_matches",
            "rating",
            *SUMMARY_METRICS,
            "partners",
            "mean_chemistry",
        )
