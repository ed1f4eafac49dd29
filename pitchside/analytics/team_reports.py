"""Team-level match reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.analytics.counters import MATCH_PLAYER_KEYS, count_flagged_events
from pitchside.analytics.events import deduplicate_events, with_counter_flags
from pitchside.analytics.register import filter_registered_players, with_team_name
from pitchside.analytics.sheets import participants, get_substitutions, player_team_map
from pitchside.files import materialize
from pitchside.functions.events import COUNTERS, sum_aggregates
from pitchside.functions.metrics import efficiencies, pass_accuracy
from pitchside.functions.utc import minutes_between
from pitchside.operators.joins import lookup_join

IMPACT_MINUTES = 15

_PASS_COUNTERS = ("anp", "akp", "normal_passes", "kp")
_TEAM_MINUTE_KEYS = ["match_id", "team_id", "minute"]


def build_team_match_report(appearances: DataFrame, teams: DataFrame) -> DataFrame:
    """Report efficiency metrics, goals, fouls, mean performance and best player per match and team."""
    totals = appearances.groupBy("match_id", "team_id").agg(
        F.count("*").alias("n_players"),
        F.avg("player_perf").alias("mean_perf"),
        F.expr(
            "min_by(player_id, (round(-player_perf, 9), player_id)) AS best_player_id"
        ),
        *sum_aggregates(*COUNTERS),
    )
    return with_team_name(totals, teams).select(
        "match_id",
        "team_id",
        "team_name",
        "n_players",
        F.expr("sot_goal + pen_goals AS goals"),
        F.expr("mfoul AS fouls"),
        *efficiencies(),
        "mean_perf",
        "best_player_id",
    )


def _count_by_team_minute(
    events: DataFrame, matches: DataFrame, players: DataFrame
) -> DataFrame:
    """Count registered participants' events, shots and passes per match, team and minute."""
    counters = ("shots", *_PASS_COUNTERS)
    rosters = (
        filter_registered_players(participants(matches), players)
        .groupBy("match_id", "kickoff")
        .agg(player_team_map())
    )
    flagged_events = deduplicate_events(
        with_counter_flags(events, counters), *MATCH_PLAYER_KEYS, "ts", "marks"
    )
    enriched_events = lookup_join(
        flagged_events, materialize(rosters), ["match_id"], sizes=events
    ).withColumns(
        {
            "team_id": F.expr("team_of[player_id]"),
            "minute": minutes_between("kickoff", "ts"),
        }
    )
    return count_flagged_events(enriched_events, _TEAM_MINUTE_KEYS, counters)


def substitution_impact(
    events: DataFrame, matches: DataFrame, players: DataFrame
) -> DataFrame:
    """Compute a team's event count, shot count and pass accuracy in the 15 minutes before and after each substitution.

    Substitutions fall on whole match minutes, so events are pre-aggregated by minute and equi-joined to the periods.
    """
    substitution_keys = ("match_id", "team_id", "sub_no", "sub_minute")
    minutes_expr = f"explode(sequence(sub_minute - {IMPACT_MINUTES}L, sub_minute + {IMPACT_MINUTES - 1}L)) AS minute"
    period_filters = {"before": "minute < sub_minute", "after": "minute >= sub_minute"}

    def period_total(counter: str, period: str) -> Column:
        return F.expr(
            f"coalesce(sum({counter}) FILTER (WHERE {period_filters[period]}), 0)"
        )

    def period_pass_accuracy(period: str) -> Column:
        return pass_accuracy(
            *[period_total(counter, period) for counter in _PASS_COUNTERS]
        )

    return (
        get_substitutions(matches)
        .selectExpr(*substitution_keys, minutes_expr)
        .join(
            _count_by_team_minute(events, matches, players), _TEAM_MINUTE_KEYS, "left"
        )
        .groupBy(*substitution_keys)
        .agg(
            *[
                period_total("n_events", period).alias(f"events_{period}")
                for period in period_filters
            ],
            *[
                period_total("shots", period).alias(f"shots_{period}")
                for period in period_filters
            ],
            *[
                period_pass_accuracy(period).alias(f"pass_acc_{period}")
                for period in period_filters
            ],
        )
    )
