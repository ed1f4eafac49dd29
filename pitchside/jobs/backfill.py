"""Rebuild all result tables from a stored season."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.analytics import career, chemistry, counters, ratings
from pitchside.functions.events import COUNTERS, sum_aggregates
from pitchside.functions.metrics import INITIAL_RATING
from pitchside.operators.pairs import symmetrize_pairs
from pitchside.season import Season
from pitchside.sources.schemas import build_uniform_ddl
from pitchside.sources.store import Store, Table, Transaction

SUMMARY_METRICS = ("goals", "fouls", "pass_acc", "duel_eff")
# Store progress key that is set once a streaming job has taken over the backfilled tables.
CONTINUED_BY_STREAMING = "carried_on_live"

_APPEARANCE_SCHEMA = (
    "match_id bigint, player_id bigint, team_id bigint, kickoff timestamp"
)

MATCH_COUNTERS = Table(
    "match_counters",
    build_uniform_ddl((*counters.MATCH_PLAYER_KEYS, *COUNTERS), "bigint"),
    counters.MATCH_PLAYER_KEYS,
)
MATCH_PERFORMANCE = Table(
    "match_performance",
    f"{_APPEARANCE_SCHEMA}, factor double, contrib double, mfoul bigint, own_goals bigint, player_perf double",
    counters.MATCH_PLAYER_KEYS,
)
RATING_HISTORY = Table(
    "rating_history",
    f"{_APPEARANCE_SCHEMA}, match_no bigint, player_perf double, prev_rating double, rating double, delta double",
    ("player_id", "match_id"),
)
RATED_PROFILES = Table(
    "rated_profiles",
    f"{career.CAREER_SCHEMA}, rating double",
    ("player_id",),
    found_by=("player_id",),
)
PAIR_CHEMISTRY = Table(
    "pair_chemistry",
    "p1 bigint, p2 bigint, n_together bigint, n_against bigint, chemistry double",
    chemistry.PAIR_KEYS,
)


def replace_results(txn: Transaction, season: Season) -> None:
    """Overwrite the five result tables. Each is built from the ones just written, so events are read only once."""
    if txn.progress.get(CONTINUED_BY_STREAMING):
        raise ValueError(
            f"A live job has carried on the tables in {txn.folder}. Backfill into another folder."
        )
    match_counters = txn.replace(MATCH_COUNTERS, season.counters)
    scored = txn.replace(
        MATCH_PERFORMANCE,
        ratings.appearances(season.participants, match_counters, season.players),
    )
    history = txn.replace(RATING_HISTORY, ratings.rating_history(scored))
    txn.replace(
        PAIR_CHEMISTRY,
        chemistry.compute_current_chemistry(chemistry.compute_chemistry_terms(history)),
    )

    totals = match_counters.groupBy("player_id").agg(*sum_aggregates(*COUNTERS))
    careers = career.update_careers(
        career.build_initial_careers(season.players), totals
    )
    rated_profiles = careers.join(
        ratings.get_latest_ratings(history), "player_id", "left"
    )
    txn.replace(RATED_PROFILES, rated_profiles.fillna({"rating": INITIAL_RATING}))


def rebuild_season(store: Store, season: Season) -> None:
    """Rebuild counters, performances, ratings, profiles and chemistry in one commit."""
    with store.transaction() as txn:
        replace_results(txn, season)


def build_player_summary(
    profiles: DataFrame, history: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return one row per profile with match count, mean performance, partner count and mean chemistry."""
    match_stats = history.groupBy("player_id").agg(
        F.count("*").alias("n_matches"), F.avg("player_perf").alias("mean_perf")
    )
    chemistry_stats = (
        symmetrize_pairs(pairs, "player_id", "partner_id")
        .groupBy("player_id")
        .agg(F.count("*").alias("partners"), F.avg("chemistry").alias("mean_chemistry"))
    )
    return (
        profiles.join(match_stats, "player_id", "left")
        .select("player_id", *SUMMARY_METRICS, "n_matches", "mean_perf", "rating")
        .join(chemistry_stats, "player_id", "left")
        .fillna(0, ["n_matches", "partners"])
    )


def build_season_summary(store: Store) -> DataFrame:
    """Summarize the stored tables as one row per player, for validating a rebuild."""
    return build_player_summary(
        store.read(RATED_PROFILES),
        store.read(RATING_HISTORY),
        store.read(PAIR_CHEMISTRY),
    )
