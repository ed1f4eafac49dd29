"""Career statistics: initial values from the player register, incremented by event counters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.analytics.counters import count_events
from pitchside.analytics.register import build_initial_profiles
from pitchside.functions.metrics import duel_efficiency, pass_accuracy
from pitchside.sources.schemas import (
    CAREER_STAT_COLUMNS,
    PROFILE_COLUMN_TYPES,
    build_ddl,
)

PASS_COUNTS = (
    "num_acc_normal_pass",
    "num_acc_key_pass",
    "num_normal_pass",
    "num_key_pass",
)
_DUEL_COUNTS = ("duels_won", "duels_neutral", "duels_fought")

# Career count column -> SQL expression that computes its increment from the match counters.
_CAREER_INCREMENTS = {
    "fouls": "mfoul",
    "goals": "sot_goal + pen_goals",
    "own_goals": "own_goals",
    "shots_on_target": "shots_on_target",
    "num_acc_normal_pass": "anp",
    "num_acc_key_pass": "akp",
    "num_normal_pass": "np + anp",
    "num_key_pass": "kp",
    "duels_won": "dwc",
    "duels_neutral": "dnc",
    "duels_fought": "total_duels",
}

# Persisted career: the published statistics, plus the state needed to update them without replaying earlier events.
CAREER_SCHEMA = build_ddl(
    {
        **{
            name: PROFILE_COLUMN_TYPES[name]
            for name in ("player_id", "player_name", *CAREER_STAT_COLUMNS)
        },
        **dict.fromkeys(_DUEL_COUNTS, "bigint"),
        "opening_pass_acc": "double",
    }
)


def _with_ratios(careers: DataFrame) -> DataFrame:
    """Derive the ratios from the counts. A ratio with a zero denominator keeps its initial value."""
    return careers.withColumns(
        {
            "pass_acc": pass_accuracy(
                *map(F.col, PASS_COUNTS), otherwise=F.col("opening_pass_acc")
            ),
            "duel_eff": duel_efficiency(
                *map(F.col, _DUEL_COUNTS), otherwise=F.col("duel_eff")
            ),
        }
    )


def build_initial_careers(players: DataFrame) -> DataFrame:
    """Build each registered player's initial career record, before any events are applied."""
    initial_careers = build_initial_profiles(players).selectExpr(
        "player_id",
        "player_name",
        *CAREER_STAT_COLUMNS,
        *[f"0L AS {name}" for name in _DUEL_COUNTS],
        "pass_acc AS opening_pass_acc",
    )
    return _with_ratios(initial_careers)


def update_careers(
    careers: DataFrame, counters: DataFrame, *extra_cols: str, how: str = "left"
) -> DataFrame:
    """Add `counters` (one row per player) to the career totals.

    `extra_cols` are passed through from `counters`. An inner join returns only the updated careers.
    """
    increments = counters.selectExpr(
        "player_id",
        *extra_cols,
        *[f"{expr} AS gained_{name}" for name, expr in _CAREER_INCREMENTS.items()],
    )
    totals = {
        name: F.expr(f"{name} + coalesce(gained_{name}, 0)")
        for name in _CAREER_INCREMENTS
    }
    return _with_ratios(
        careers.join(increments, "player_id", how).withColumns(totals)
    ).select(*careers.columns, *extra_cols)


def career_totals(events: DataFrame, players: DataFrame) -> DataFrame:
    """Compute each registered player's career statistics after applying all events."""
    careers = update_careers(
        build_initial_careers(players), count_events(events, ["player_id"])
    )
    return careers.select("player_id", *CAREER_STAT_COLUMNS)
