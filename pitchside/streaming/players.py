"""Player-level streaming jobs over the stored events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.analytics.counters import MATCH_PLAYER_KEYS
from pitchside.analytics.events import with_counter_flags
from pitchside.analytics.register import filter_registered_players, get_profiles
from pitchside.functions import utc
from pitchside.functions.events import (
    FOUL,
    OWN_GOAL,
    SHOT,
    counter_condition,
    is_late,
    sum_aggregates,
    count_aggregates,
)
from pitchside.operators.picks import top_per_key
from pitchside.sources.store import Table, Transaction, build_sum_merges
from pitchside.streaming.deliveries import deduplicate_event_stream
from pitchside.streaming.job import LiveJob, merge_aggregates

MAX_BURST_GAP = 2 * utc.MINUTE
MIN_BURST_EVENTS = 3
FOUL_ALERT_THRESHOLD = 3
CHART_PLACES = 20

_SESSION_SCHEMA = "match_id bigint, player_id bigint, first_ts timestamp, last_ts timestamp, n_events bigint, shots bigint"


class PlayerBursts(LiveJob):
    """Maintains each player's bursts: sessions of three or more events with no gap longer than two minutes.

    Shorter sessions are stored too, since a new event, possibly out of order, may extend one or merge two.
    """

    output = Table("player_bursts", _SESSION_SCHEMA, MATCH_PLAYER_KEYS)
    flurries = Table(
        "flurries", _SESSION_SCHEMA, MATCH_PLAYER_KEYS, found_by=("match_id",)
    )

    def stream(self) -> DataFrame:
        return deduplicate_event_stream(
            self.inputs.events().filter(~is_late()),
            (*MATCH_PLAYER_KEYS, "ts", "event_code"),
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        session_aggs = [
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *sum_aggregates("n_events", "shots"),
        ]
        events = batch.selectExpr(
            "*",
            "ts AS first_ts",
            "ts AS last_ts",
            "1 AS n_events",
            f"int(event_code = {SHOT}) AS shots",
        )
        # Events in the same two-minute bucket always share a session. Pre-aggregating them bounds the window partition
        # size below by the match duration, regardless of how many events a player has.
        buckets = (
            events.groupBy(
                *MATCH_PLAYER_KEYS, utc.period_index("ts", MAX_BURST_GAP).alias("slot")
            )
            .agg(*session_aggs)
            .drop("slot")
        )
        existing_sessions = txn.read_matching(
            self.flurries, batch.select(*MATCH_PLAYER_KEYS)
        )
        partial_sessions = filter_registered_players(
            buckets, self.players, sizes=batch
        ).unionByName(existing_sessions)

        window = Window.partitionBy(*MATCH_PLAYER_KEYS).orderBy("first_ts")
        prev_session_end = F.max(utc.add_seconds("last_ts", MAX_BURST_GAP)).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        with_gap_flag = partial_sessions.withColumn(
            "after_gap", F.col("first_ts") > prev_session_end
        )
        with_session_id = with_gap_flag.withColumn(
            "flurry", F.count_if("after_gap").over(window)
        )
        sessions = txn.add(
            self.flurries,
            with_session_id.groupBy(*MATCH_PLAYER_KEYS, "flurry").agg(*session_aggs),
        )
        txn.add(self.output, sessions.filter(F.col("n_events") >= MIN_BURST_EVENTS))


class FoulAlerts(LiveJob):
    """Appends an alert for a player's third foul in a match and for each own goal. Events must arrive in `seq` order."""

    output = Table(
        "foul_alerts",
        "event_id bigint, match_id bigint, player_id bigint, alert string, ts timestamp",
    )
    fouls = Table(
        "fouls",
        "match_id bigint, player_id bigint, fouls bigint",
        MATCH_PLAYER_KEYS,
        build_sum_merges("fouls"),
        ("match_id",),
    )

    def stream(self) -> DataFrame:
        alert_candidates = self.inputs.events().filter(
            F.col("event_code").isin(FOUL, OWN_GOAL)
        )
        return deduplicate_event_stream(
            alert_candidates, ("seq", *MATCH_PLAYER_KEYS, "event_code", "ts")
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        alert_candidates = filter_registered_players(batch, self.players)
        fouls = alert_candidates.filter(F.col("event_code") == FOUL)
        third_fouls = (
            top_per_key(
                fouls, MATCH_PLAYER_KEYS, ["seq", "event_id"], FOUL_ALERT_THRESHOLD
            )
            .join(
                txn.read_matching(self.fouls, fouls.select(*MATCH_PLAYER_KEYS)),
                list(MATCH_PLAYER_KEYS),
                "left",
            )
            .filter(f"coalesce(fouls, 0) + place = {FOUL_ALERT_THRESHOLD}")
            .select(*alert_candidates.columns, F.lit("third_foul").alias("alert"))
        )
        own_goals = alert_candidates.filter(F.col("event_code") == OWN_GOAL).withColumn(
            "alert", F.lit("own_goal")
        )
        txn.add(self.output, own_goals.unionByName(third_fouls))
        txn.add(
            self.fouls,
            fouls.groupBy(*MATCH_PLAYER_KEYS).agg(F.count("*").alias("fouls")),
        )


class TopScorers(LiveJob):
    """Overwrites the leaderboard of the season's top twenty scorers after every batch."""

    output = Table(
        "top_scorers",
        "place int, player_id bigint, player_name string, goals bigint, pen_goals bigint",
    )
    scorers = Table(
        "scorers",
        "player_id bigint, player_name string, goals bigint, pen_goals bigint",
        ("player_id",),
        found_by=("player_id",),
    )

    def stream(self) -> DataFrame:
        return deduplicate_event_stream(
            with_counter_flags(self.inputs.events()).filter(counter_condition("goals")),
            ("player_id", "marks"),
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        player_names = get_profiles(self.players, "player_name")
        batch_goals = (
            batch.groupBy("player_id")
            .agg(*count_aggregates("goals", "pen_goals"))
            .join(player_names, "player_id")
        )
        merge_exprs = [
            F.max("player_name").alias("player_name"),
            *sum_aggregates("goals", "pen_goals"),
        ]
        updated_scorers = txn.add(
            self.scorers, merge_aggregates(txn, self.scorers, batch_goals, merge_exprs)
        )
        # Goal counts never decrease, so only the previous leaders and this batch's scorers need to be ranked.
        candidates = (
            txn.read(self.output)
            .drop("place")
            .join(updated_scorers, "player_id", "left_anti")
            .unionByName(updated_scorers)
        )
        top_scorers = candidates.orderBy(F.desc("goals"), "player_id").limit(
            CHART_PLACES
        )
        leaderboard = top_scorers.agg(
            F.expr("sort_array(collect_list(struct(-goals AS behind, *))) AS chart")
        )
        txn.replace(
            self.output,
            leaderboard.selectExpr("posexplode(chart)").selectExpr(
                "pos + 1 AS place", "col.*"
            ),
        )
