"""Pairwise player chemistry: 0.5 plus one term per shared match.

The table is sparse: only pairs with a shared match have a row (`p1 < p2`). All other pairs default to 0.5.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.analytics.ratings import MATCH_ORDER
from pitchside.analytics.register import with_profile
from pitchside.files import materialize
from pitchside.functions.metrics import (
    INITIAL_CHEMISTRY,
    descending_score_order,
    chemistry_term,
)
from pitchside.operators.pairs import (
    symmetrize_pairs,
    pairs_within,
    pairs_within_record,
)
from pitchside.operators.picks import top_per_key
from pitchside.operators.scan import OrderedGroups, RunningSum
from pitchside.operators.skew import find_heavy_keys

PAIR_KEYS = ("p1", "p2")


def compute_chemistry_terms(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute the chemistry term for each pair of rated players in a match.

    Each column in `extra_cols` is passed through as `<name>1` and `<name>2`. A match's players come from the two
    team sheets of a single header, so the pair count grows linearly with the number of matches.
    """
    return (
        pairs_within_record(
            history, "match_id", "player_id", "team_id", "delta", *extra_cols
        )
        .withColumn("same_team", F.expr("team_id1 = team_id2"))
        .withColumn(
            "term", chemistry_term(F.col("delta1"), F.col("delta2"), F.col("same_team"))
        )
    )


def get_hot_player_meetings(history: DataFrame) -> DataFrame:
    """Return per-match pairs of hot-key players (too many matches for one task). Only these pairs can be skewed."""
    hot_keys = find_heavy_keys(history, ["player_id"])
    hot_player_history = (
        history.limit(0) if hot_keys is None else hot_keys.only(history)
    )
    return pairs_within_record(
        hot_player_history, "match_id", "player_id", "kickoff"
    ).withColumnRenamed("kickoff1", "kickoff")


def aggregate_pair_changes(terms: DataFrame) -> DataFrame:
    """Count each pair's matches as teammates and as opponents, and sum its terms into `change`."""
    return terms.groupBy(*PAIR_KEYS).agg(
        F.expr("count_if(same_team) AS n_together"),
        F.expr("count_if(NOT same_team) AS n_against"),
        F.expr("sum(term) AS change"),
    )


def compute_current_chemistry(terms: DataFrame) -> DataFrame:
    """Compute the current chemistry of every pair with a shared match."""
    return (
        aggregate_pair_changes(terms)
        .withColumn("chemistry", INITIAL_CHEMISTRY + F.col("change"))
        .drop("change")
    )


def compute_chemistry_history(history: DataFrame) -> DataFrame:
    """Compute each pair's cumulative chemistry after every shared match."""
    terms = compute_chemistry_terms(history, "kickoff").withColumnRenamed(
        "kickoff1", "kickoff"
    )
    return (
        OrderedGroups.of(
            terms, PAIR_KEYS, MATCH_ORDER, get_hot_player_meetings(history)
        )
        .scan(meeting_no=RunningSum("1"), change=RunningSum("term"))
        .derive(chemistry=f"{INITIAL_CHEMISTRY}D + change")
        .rows()
        .select(
            *PAIR_KEYS,
            "match_id",
            "kickoff",
            "meeting_no",
            "same_team",
            "term",
            "chemistry",
        )
    )


def update_chemistry(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `aggregate_pair_changes` output to the stored `meetings` and `chemistry`. Return only the updated pairs."""
    previous_state = state.selectExpr(
        *PAIR_KEYS, "meetings AS earlier_meetings", "chemistry AS earlier_chemistry"
    )
    return changes.join(
        previous_state.hint("merge"), list(PAIR_KEYS), "left"
    ).selectExpr(
        *PAIR_KEYS,
        "n_together + n_against AS new_meetings",
        "coalesce(earlier_meetings, 0) + new_meetings AS meetings",
        f"coalesce(earlier_chemistry, {INITIAL_CHEMISTRY}D) AS chemistry_before",
        "chemistry_before + change AS chemistry",
    )


def mean_chemistry(change_col: str, group_size_col: str) -> Column:
    """Return the mean chemistry over all pairs in a group from their total change, or null if there are no pairs."""
    return F.expr(
        f"{INITIAL_CHEMISTRY}D + try_divide(coalesce({change_col}, 0), {group_size_col} * ({group_size_col} - 1) / 2)"
    )


def build_squad_matrix(ratings: DataFrame, chemistry: DataFrame) -> DataFrame:
    """Return the chemistry of every ordered pair in each club's current squad, including pairs with no shared match."""
    squads = materialize(
        ratings.filter("team_id IS NOT NULL").select("team_id", "player_id")
    )
    pairs = pairs_within(squads, "team_id", "player_id").join(
        chemistry, list(PAIR_KEYS), "left"
    )
    pair_chemistry = pairs.selectExpr(
        "team_id",
        *PAIR_KEYS,
        "chemistry IS NOT NULL AS met",
        f"coalesce(chemistry, {INITIAL_CHEMISTRY}D) AS chemistry",
    )
    return symmetrize_pairs(pair_chemistry, "p1", "p2").select(
        "team_id", *PAIR_KEYS, "met", "chemistry"
    )


def find_best_partners(
    chemistry: DataFrame, players: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each player's `top_n` teammates by chemistry."""
    teammates = symmetrize_pairs(
        chemistry.filter("n_together >= 1"), "subject", "player_id"
    )
    top_partners = materialize(
        top_per_key(
            teammates,
            ["subject"],
            descending_score_order("chemistry", "player_id"),
            top_n,
        )
    )
    return with_profile(top_partners, players, "player_name").selectExpr(
        "subject AS player_id",
        "place",
        "player_id AS partner_id",
        "player_name AS partner_name",
        "n_together",
        "chemistry",
    )


def compute_prematch_strength(history: DataFrame) -> DataFrame:
    """Compute the mean rating and chemistry of each starting lineup, using only prior matches."""
    terms = compute_chemistry_terms(history, "kickoff", "started").selectExpr(
        *PAIR_KEYS,
        "kickoff1 AS kickoff",
        "match_id",
        "term",
        "IF(same_team AND started1 AND started2, team_id1, NULL) AS team_id",
    )
    pair_groups = OrderedGroups.of(
        terms, PAIR_KEYS, MATCH_ORDER, get_hot_player_meetings(history)
    )
    prior_changes = pair_groups.scan(change=RunningSum("term", inclusive=False)).rows()
    lineup_changes = (
        prior_changes.filter("team_id IS NOT NULL")
        .groupBy("match_id", "team_id")
        .agg(F.sum("change").alias("change"))
    )
    lineup_stats = (
        history.filter("started")
        .groupBy("match_id", "team_id")
        .agg(
            F.count("*").alias("n_starters"), F.avg("prev_rating").alias("mean_rating")
        )
    )
    return lineup_stats.join(lineup_changes, ["match_id", "team_id"], "left").select(
        *lineup_stats.columns,
        mean_chemistry("change", "n_starters").alias("mean_chemistry"),
    )
