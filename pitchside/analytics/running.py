"""Running player metrics, updated after every pass, duel, free kick and shot."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.analytics.career import PASS_COUNTS
from pitchside.analytics.counters import MATCH_PLAYER_KEYS
from pitchside.analytics.events import deduplicate_events, with_counter_flags
from pitchside.analytics.register import filter_registered_players, get_profiles
from pitchside.functions.events import DUEL, FREE_KICK, PASS, SHOT, increment
from pitchside.functions.metrics import (
    duel_efficiency,
    free_kick_efficiency,
    pass_accuracy,
    shot_efficiency,
)
from pitchside.operators.scan import OrderedGroups, RunningSum

_EVENT_ORDER = ("ts", "event_id")


@dataclass(frozen=True)
class RunningMetric:
    """A ratio computed from running counts for one event code.

    `counts` maps each of the formula's arguments, in order, to the event counter that increments it.
    """

    name: str
    event_code: int
    counts: Mapping[str, str]
    formula: Callable[..., Column]

    def deliveries(self, events: DataFrame) -> DataFrame:
        """Filter raw events to those with this metric's event code and a non-null `player_id`."""
        return events.filter(
            f"event_code = {self.event_code} AND player_id IS NOT NULL"
        )

    def marked(self, raw_events: DataFrame) -> DataFrame:
        """Add this metric's counter flags to the events and deduplicate them."""
        return deduplicate_events(
            with_counter_flags(raw_events, list(self.counts.values())),
            *MATCH_PLAYER_KEYS,
            "ts",
            "marks",
        )

    def value(self) -> Column:
        """Return the metric expression, for use on a DataFrame that has the count columns."""
        return self.formula(*map(F.col, self.counts)).alias(self.name)


PASS_ACCURACY = RunningMetric(
    name="pass_acc",
    event_code=PASS,
    counts=dict(zip(PASS_COUNTS, ("anp", "akp", "normal_passes", "kp"), strict=True)),
    formula=pass_accuracy,
)
DUEL_EFFICIENCY = RunningMetric(
    name="duel_eff",
    event_code=DUEL,
    counts={name: name for name in ("dwc", "dnc", "total_duels")},
    formula=duel_efficiency,
)
FREE_KICK_EFFICIENCY = RunningMetric(
    name="fkick_eff",
    event_code=FREE_KICK,
    counts={name: name for name in ("eff_k", "penalty", "total_kicks")},
    formula=free_kick_efficiency,
)
SHOT_EFFICIENCY = RunningMetric(
    name="shots_eff",
    event_code=SHOT,
    counts={name: name for name in ("sot_goal", "shots_on_target", "total_shots")},
    formula=shot_efficiency,
)


def with_running_counts(
    events: DataFrame,
    initial_counts: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    counts: Mapping[str, str],
    sizes: DataFrame,
) -> DataFrame:
    """Add running counts to flagged events, starting from `initial_counts`. Keys with no initial row are dropped.

    The initial rows are unioned with the events to avoid a join. Their ordering columns are null, so they sort first.
    """
    increments = events.withColumns(
        {name: F.expr(increment(counter)) for name, counter in counts.items()}
    )
    return (
        OrderedGroups.of(
            increments.unionByName(initial_counts, allowMissingColumns=True),
            keys,
            order_by,
            sizes,
        )
        .scan(
            openings=RunningSum("int(marks IS NULL)"),
            **{name: RunningSum(name) for name in counts},
        )
        .rows()
        .filter("marks IS NOT NULL AND openings = 1")
        .drop("openings")
    )


def running_pass_accuracy(events: DataFrame, players: DataFrame) -> DataFrame:
    """Compute career pass counts and accuracy after every pass, starting from the counts in the player's profile."""
    metric = PASS_ACCURACY
    initial_counts = get_profiles(players, *PASS_COUNTS)
    passes = metric.deliveries(events)
    totals = with_running_counts(
        metric.marked(passes),
        initial_counts,
        ["player_id"],
        _EVENT_ORDER,
        metric.counts,
        passes,
    )
    return totals.select(
        "event_id", "player_id", "match_id", "ts", *PASS_COUNTS, metric.value()
    )


def _compute_running_match_metric(
    metric: RunningMetric, events: DataFrame, players: DataFrame
) -> DataFrame:
    raw_events = metric.deliveries(events)
    valid_events = filter_registered_players(
        metric.marked(raw_events), players, sizes=raw_events
    )
    running_sums = {
        name: RunningSum(increment(counter)) for name, counter in metric.counts.items()
    }
    totals = (
        OrderedGroups.of(
            valid_events, MATCH_PLAYER_KEYS, _EVENT_ORDER, sizes=raw_events
        )
        .scan(**running_sums)
        .rows()
    )
    return totals.select(
        "event_id", *MATCH_PLAYER_KEYS, "ts", *metric.counts, metric.value()
    )


def running_duel_efficiency(events: DataFrame, players: DataFrame) -> DataFrame:
    """Compute running duel outcome counts and efficiency per match and player."""
    return _compute_running_match_metric(DUEL_EFFICIENCY, events, players).selectExpr(
        "event_id",
        *MATCH_PLAYER_KEYS,
        "ts",
        "dwc",
        "dnc",
        "total_duels - dwc - dnc AS dlc",
        "duel_eff",
    )


def compute_running_free_kick_efficiency(
    events: DataFrame, players: DataFrame
) -> DataFrame:
    """Compute running free-kick counts and efficiency per match and player."""
    return _compute_running_match_metric(FREE_KICK_EFFICIENCY, events, players)


def compute_running_shot_efficiency(events: DataFrame, players: DataFrame) -> DataFrame:
    """Compute running shot counts and efficiency per match and player."""
    return _compute_running_match_metric(SHOT_EFFICIENCY, events, players)
