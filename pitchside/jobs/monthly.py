"""Incrementally update stored careers, ratings and chemistry one calendar month at a time.

Each load needs only that month's data and the stored rows of the affected players and pairs. A month is committed
atomically with its progress entry, so a run resumes after the last loaded month and no month is applied twice.
While a season is in progress, pass today's date as `until` to defer the incomplete month to a later run.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.analytics.career import (
    CAREER_SCHEMA,
    update_careers,
    build_initial_careers,
)
from pitchside.analytics.chemistry import (
    PAIR_KEYS,
    update_chemistry,
    compute_chemistry_terms,
    aggregate_pair_changes,
)
from pitchside.analytics.counters import MATCH_PLAYER_KEYS, count_events
from pitchside.analytics.ratings import appearances, get_latest_ratings, rating_history
from pitchside.analytics.sheets import participants
from pitchside.files import materialize, scratch_scope
from pitchside.functions.utc import month_start
from pitchside.operators.joins import prefilter_by_keys
from pitchside.season import Season
from pitchside.sources.store import Store, Table, Transaction

CAREERS = Table("careers", CAREER_SCHEMA, ("player_id",))
CAREER_VERSIONS = Table(
    "career_versions", f"{CAREER_SCHEMA}, load_month date, new_events bigint"
)
RATINGS = Table(
    "ratings",
    "player_id bigint, rating double",
    ("player_id",),
    found_by=("player_id",),
)
CHEMISTRY = Table(
    "chemistry", "p1 bigint, p2 bigint, meetings bigint, chemistry double", PAIR_KEYS
)
CHEMISTRY_VERSIONS = Table(
    "chemistry_versions",
    f"{CHEMISTRY.schema}, load_month date, new_meetings bigint, chemistry_before double",
)

# Store progress keys that track the loaded months.
CAREER_MONTHS = "career_months"
CHEMISTRY_MONTHS = "chemistry_months"


def _is_pending(
    timestamp_col: str, loaded_months: list[str], until: date | None
) -> Column:
    """Build a pushdown-friendly predicate for timestamps after the loaded months and before the month of `until`."""
    predicate = F.lit(True)
    if loaded_months:
        last = date.fromisoformat(loaded_months[-1])
        predicate &= F.col(timestamp_col) >= datetime(
            last.year + last.month // 12, last.month % 12 + 1, 1, tzinfo=UTC
        )
    if until:
        predicate &= F.col(timestamp_col) < datetime(
            until.year, until.month, 1, tzinfo=UTC
        )
    return predicate


def _load_months(
    store: Store,
    progress_key: str,
    df: DataFrame,
    load_fn: Callable[[Transaction, date, DataFrame], None],
) -> None:
    """Call `load_fn` for each `load_month` in order, committing each month atomically with its progress entry."""
    with scratch_scope(store.spark):
        by_month = materialize(df, "load_month")
        for (month,) in sorted(by_month.select("load_month").distinct().collect()):
            with store.transaction() as tables:
                load_fn(tables, month, by_month.filter(F.col("load_month") == month))
                tables.progress.setdefault(progress_key, []).append(month.isoformat())


def _load_careers(tables: Transaction, month: date, counters: DataFrame) -> None:
    careers = tables.read_matching(CAREERS, counters.select("player_id"))
    updated = update_careers(careers, counters, "n_events", how="inner")
    versions = updated.withColumns(
        {"new_events": F.col("n_events"), "load_month": F.lit(month)}
    )
    tables.add(CAREER_VERSIONS, versions, also_into=CAREERS)


def load_career_months(store: Store, season: Season, until: date | None = None) -> None:
    """Apply events to careers in monthly batches by `received_at`, retaining each version.

    Players added to the register since the last run start from their initial stats.
    """
    with store.transaction() as tables:
        tables.add(
            CAREERS,
            build_initial_careers(season.players).join(
                tables.read(CAREERS), "player_id", "left_anti"
            ),
        )
    events = season.events.filter(
        _is_pending("received_at", store.progress.get(CAREER_MONTHS, []), until)
    )
    counters = count_events(
        events.withColumn("load_month", month_start("received_at")),
        ["load_month", "player_id"],
    )
    _load_months(store, CAREER_MONTHS, counters, _load_careers)


def _load_chemistry(tables: Transaction, month: date, performances: DataFrame) -> None:
    current_ratings = tables.read_matching(RATINGS, performances.select("player_id"))
    history = materialize(rating_history(performances, standing=current_ratings))
    tables.add(RATINGS, get_latest_ratings(history))
    changes = materialize(aggregate_pair_changes(compute_chemistry_terms(history)))
    updated = update_chemistry(
        tables.read_matching(CHEMISTRY, changes.select(*PAIR_KEYS)), changes
    )
    tables.add(
        CHEMISTRY_VERSIONS,
        updated.withColumn("load_month", F.lit(month)),
        also_into=CHEMISTRY,
    )


def get_pending_matches(
    season: Season, loaded_months: list[str], until: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the first headers of matches that kick off in pending months, and the events to aggregate for them."""
    matches = season.matches.filter(_is_pending("kickoff", loaded_months, until))
    if not loaded_months and not until:
        return matches, season.events
    matches = materialize(matches)
    return matches, prefilter_by_keys(season.events, matches, ["match_id"])


def load_chemistry_months(
    store: Store, season: Season, until: date | None = None
) -> None:
    """Apply matches to ratings and chemistry in monthly batches by kickoff, and log every pair's change."""
    matches, events = get_pending_matches(
        season, store.progress.get(CHEMISTRY_MONTHS, []), until
    )
    performances = appearances(
        participants(matches), count_events(events, MATCH_PLAYER_KEYS), season.players
    ).select(
        *MATCH_PLAYER_KEYS,
        "team_id",
        "kickoff",
        "player_perf",
        month_start("kickoff").alias("load_month"),
    )
    _load_months(store, CHEMISTRY_MONTHS, performances, _load_chemistry)
