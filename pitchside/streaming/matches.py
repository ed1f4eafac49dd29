"""Match-level streaming jobs over the stored events."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.analytics.counters import MATCH_PLAYER_KEYS, count_flagged_events
from pitchside.analytics.events import with_counter_flags
from pitchside.analytics.register import filter_registered_players
from pitchside.analytics.sheets import get_first_headers, rosters
from pitchside.files import materialize
from pitchside.functions import utc
from pitchside.functions.events import COUNTERS, is_late, sum_aggregates
from pitchside.functions.metrics import EFFICIENCIES, efficiencies
from pitchside.operators.joins import lookup_join
from pitchside.sources.schemas import build_uniform_ddl
from pitchside.sources.store import Table, Transaction, build_sum_merges
from pitchside.streaming.deliveries import LiveCounters, deduplicate_event_stream
from pitchside.streaming.job import LiveJob

DEADLINE_AFTER_KICKOFF = 3 * utc.HOUR
TEMPO_STEP = 5 * utc.MINUTE
TEMPO_WINDOW = 2 * TEMPO_STEP

_MATCH_TEAM_KEY = ("match_id", "team_id")
_TEAM_COUNTERS = ("passes", "shots", "fouls", "goals")
_TEMPO_COUNTERS = ("passes", "duels", "shots", "fouls")
# Store progress key for the latest `received_at` seen.
_CLOCK_KEY = "clock_micros"


class FinalisedMatches(LiveJob):
    """Closes each match three hours after kickoff and appends its players' final ratios exactly once.

    The job's clock is the latest `received_at` seen. No event is lost: events that arrive after their match's deadline
    or after it closes are counted in `missed`, and events that arrive before their header are buffered with no timeout.
    """

    output = Table(
        "finalised_matches",
        f"match_id bigint, player_id bigint, deadline timestamp, n_events bigint, {build_uniform_ddl(EFFICIENCIES, 'double')}",
    )
    missed = Table(
        "missed_deadlines",
        "match_id bigint, n_events bigint",
        ("match_id",),
        build_sum_merges("n_events"),
    )
    deadlines = Table(
        "deadlines", "match_id bigint, deadline timestamp", found_by=("match_id",)
    )
    early = Table(
        "early_events",
        "match_id bigint, player_id bigint, received_at timestamp, marks int",
        found_by=("match_id",),
    )
    open_counters = Table(
        "open_counters",
        f"deadline timestamp, {build_uniform_ddl((*MATCH_PLAYER_KEYS, 'n_events', *COUNTERS), 'bigint')}",
    )

    def stream(self) -> DataFrame:
        events = deduplicate_event_stream(
            with_counter_flags(self.inputs.events()), (*MATCH_PLAYER_KEYS, "marks")
        )
        headers = (
            replace(self.inputs, files_per_batch=None).headers().drop("teams_data")
        )
        return events.unionByName(headers, allowMissingColumns=True)

    def waiting(self) -> DataFrame:
        """Return the buffered events whose match header has not arrived yet."""
        return lookup_join(
            self.store.read(self.early),
            self.store.read(self.deadlines),
            ["match_id"],
            "left_anti",
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        existing_matches = txn.read_matching(
            self.deadlines, batch.select("match_id")
        ).withColumn("closed", _is_deadline_reached(txn))
        headers = get_first_headers(
            batch.filter("header_no IS NOT NULL").select(
                "match_id", "header_no", "kickoff"
            )
        )
        batch_deadlines = headers.withColumn(
            "deadline", utc.add_seconds("kickoff", DEADLINE_AFTER_KICKOFF)
        )
        new_matches = txn.add(
            self.deadlines,
            batch_deadlines.join(existing_matches, "match_id", "left_anti"),
        )
        matches = existing_matches.union(new_matches.withColumn("closed", F.lit(False)))

        events = batch.filter("header_no IS NULL").select(
            *MATCH_PLAYER_KEYS, "received_at", "marks"
        )
        buffered_events = txn.read_matching(self.early, new_matches.select("match_id"))
        txn.add(self.early, lookup_join(events, matches, ["match_id"], "left_anti"))
        with_deadline = lookup_join(
            events.union(buffered_events), matches, ["match_id"], sizes=events
        )
        with_deadline = with_deadline.withColumn(
            "on_time", F.expr("received_at < deadline AND NOT closed")
        )
        counts = materialize(
            count_flagged_events(
                with_deadline, (*MATCH_PLAYER_KEYS, "deadline", "on_time")
            )
        )
        txn.add(
            self.missed,
            counts.filter("NOT on_time")
            .groupBy("match_id")
            .agg(*sum_aggregates("n_events")),
        )

        clock_expr = F.greatest(
            F.max(F.unix_micros("received_at")), F.lit(txn.progress.get(_CLOCK_KEY))
        )
        txn.progress[_CLOCK_KEY] = events.agg(clock_expr).first()[0]
        pending_counts = (
            counts.filter("on_time")
            .drop("on_time")
            .unionByName(txn.read(self.open_counters))
        )
        totals = pending_counts.groupBy(*MATCH_PLAYER_KEYS, "deadline").agg(
            *sum_aggregates("n_events", *COUNTERS)
        )
        final_totals = filter_registered_players(
            totals.filter(_is_deadline_reached(txn)), self.players, sizes=pending_counts
        )
        txn.add(self.output, final_totals.select("*", *efficiencies()))
        txn.replace(self.open_counters, totals.filter(~_is_deadline_reached(txn)))


def _is_deadline_reached(txn: Transaction) -> Column:
    """Return a predicate for whether the job's clock has reached the row's `deadline`."""
    clock_micros = txn.progress.get(_CLOCK_KEY)
    return (
        F.lit(False)
        if clock_micros is None
        else F.unix_micros("deadline") <= clock_micros
    )


class TeamTotals(LiveJob):
    """Maintains each team's totals by joining the event stream to a header stream in `header_no` order.

    Events that arrive before their header are buffered as per-player counters, with no timeout.
    """

    output = Table(
        "team_totals",
        build_uniform_ddl((*_MATCH_TEAM_KEY, "n_events", *_TEAM_COUNTERS), "bigint"),
        _MATCH_TEAM_KEY,
        build_sum_merges("n_events", *_TEAM_COUNTERS),
    )
    rosters = Table(
        "rosters",
        "match_id bigint, team_of map<bigint, bigint>",
        found_by=("match_id",),
    )
    per_player = LiveCounters(MATCH_PLAYER_KEYS, _TEAM_COUNTERS)

    def stream(self) -> DataFrame:
        return self.per_player.sets(self.inputs.events()).unionByName(
            self.inputs.headers(), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        existing_rosters = txn.read_matching(self.rosters, batch.select("match_id"))
        headers = batch.filter("header_no IS NOT NULL").select(
            "header_no", "match_id", "kickoff", "teams_data"
        )
        new_rosters = txn.add(
            self.rosters,
            rosters(
                get_first_headers(headers).join(
                    existing_rosters, "match_id", "left_anti"
                )
            ),
        )
        buffered_counts = txn.read_matching(
            self.per_player.table, new_rosters.select("match_id")
        )
        batch_counts = self.per_player.advance(batch.filter("header_no IS NULL"), txn)

        with_roster = lookup_join(
            batch_counts.union(buffered_counts),
            existing_rosters.union(new_rosters),
            ["match_id"],
        )
        with_team = with_roster.withColumn(
            "team_id", F.expr("team_of[player_id]")
        ).filter("team_id IS NOT NULL")
        txn.add(
            self.output,
            with_team.groupBy(*self.output.key).agg(
                *sum_aggregates("n_events", *_TEAM_COUNTERS)
            ),
        )


class MatchMomentum(LiveJob):
    """Maintains each match's event counts over ten-minute windows that slide every five minutes.

    Lateness is determined from each event's own timestamps rather than a watermark, so arrival order does not matter.
    """

    output = Table(
        "match_momentum",
        f"match_id bigint, window_start timestamp, {build_uniform_ddl(('n_events', *_TEMPO_COUNTERS), 'bigint')}",
        ("match_id", "window_start"),
        build_sum_merges("n_events", *_TEMPO_COUNTERS),
    )
    per_step = LiveCounters(("match_id", "step_no"), _TEMPO_COUNTERS)

    def stream(self) -> DataFrame:
        on_time_events = self.inputs.events().filter(~is_late())
        return self.per_step.sets(
            on_time_events.withColumn("step_no", utc.period_index("ts", TEMPO_STEP))
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        step_start = F.timestamp_seconds(F.col("step_no") * TEMPO_STEP)
        window = F.window(
            step_start, f"{TEMPO_WINDOW} seconds", f"{TEMPO_STEP} seconds"
        )
        windowed = self.per_step.advance(batch, txn).withColumn(
            "window_start", window["start"]
        )
        txn.add(
            self.output,
            windowed.groupBy(*self.output.key).agg(
                *sum_aggregates("n_events", *_TEMPO_COUNTERS)
            ),
        )
