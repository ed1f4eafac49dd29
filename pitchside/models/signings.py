"""Recommend signings based on the chemistry a player is expected to build with a squad.

The affinity of two players is their chemistry gain per match as teammates. Matches played as opponents
contribute with the opposite sign.
"""

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.analytics.chemistry import PAIR_KEYS, compute_chemistry_terms
from pitchside.analytics.ratings import get_latest_ratings
from pitchside.analytics.register import with_profile
from pitchside.files import materialize
from pitchside.models.affinity import VECTOR_LENGTH, AffinityModel, mean_vector
from pitchside.operators.inner_products import top_inner_products
from pitchside.operators.joins import lookup_join, semi_join
from pitchside.operators.pairs import symmetrize_pairs

# Final fraction of the season, by time, held out to validate the latent factors.
HELD_OUT_SHARE = 0.25


def pair_affinities(terms: DataFrame) -> DataFrame:
    """Compute the observed `affinity` of each pair of players who have appeared in the same match."""
    return terms.groupBy(*PAIR_KEYS).agg(
        F.expr("avg(IF(same_team, term, -term)) AS affinity")
    )


def _observed_affinities(history: DataFrame) -> DataFrame:
    return materialize(pair_affinities(compute_chemistry_terms(history)))


def factor_trust(history: DataFrame) -> float:
    """Estimate how well latent factors fitted on earlier matches generalize to later ones, from 0 to 1.

    This is the regression slope of bias-adjusted holdout affinities on factor predictions, minus two standard errors.
    """
    start_ts, end_ts = history.selectExpr(
        "min(unix_seconds(kickoff))", "max(unix_seconds(kickoff))"
    ).first()
    if start_ts == end_ts:
        return 0.0
    is_holdout = F.unix_seconds("kickoff") > end_ts - HELD_OUT_SHARE * (
        end_ts - start_ts
    )
    training = _observed_affinities(history.filter(~is_holdout))
    holdout = _observed_affinities(history.filter(is_holdout))
    samples = (
        AffinityModel.fit(training)
        .predict(holdout)
        .selectExpr("by_factors AS x", "affinity - expected + x AS y")
    )
    n, sum_xx, sum_xy, sum_yy = samples.selectExpr(
        "count(*)", "sum(x * x)", "sum(x * y)", "sum(y * y)"
    ).first()
    if not sum_xx:
        return 0.0
    std_error = sqrt(max(0.0, sum_yy - sum_xy**2 / sum_xx) / (n * sum_xx))
    return round(min(1.0, max(0.0, sum_xy / sum_xx - 2 * std_error)), 2)


def recommend_signings(
    history: DataFrame, players: DataFrame, count: int = 5
) -> DataFrame:
    """Return each club's top external players by `expected_gain` in chemistry per teammate per match.

    All players at other clubs are eligible, regardless of how many squad members they have met (`members_met`).
    The latent factors are weighted by `factor_trust`. At 0, the season shows no persistent pair-specific effect,
    so every club is recommended the players with the highest overall affinity.
    """
    history = materialize(history)
    affinities = _observed_affinities(history)
    factor_weight = factor_trust(history)
    model = AffinityModel.fit(affinities).shrunk(factor_weight)
    members = materialize(get_latest_ratings(history).join(model.vectors, "player_id"))
    squad_vectors = (
        members.groupBy("team_id")
        .agg(mean_vector("seeks", VECTOR_LENGTH))
        .toDF("query_id", "query")
    )
    candidates = members.selectExpr(
        "player_id AS item_id", "offers AS item", "team_id AS current_team_id", "rating"
    )
    ranked = top_inner_products(
        squad_vectors, candidates, count, eligible="query_id != current_team_id"
    )
    ranked = materialize(
        ranked.withColumnsRenamed({"query_id": "team_id", "item_id": "player_id"})
    )

    observed_pairs = semi_join(
        symmetrize_pairs(affinities, "member", "player_id"), ranked.select("player_id")
    )
    pair_teams = lookup_join(
        observed_pairs, members.selectExpr("player_id AS member", "team_id"), ["member"]
    )
    signings = ranked.join(
        pair_teams.groupBy("team_id", "player_id").count(),
        ["team_id", "player_id"],
        "left",
    ).selectExpr(
        "team_id",
        "place",
        "player_id",
        "current_team_id",
        "rating",
        "coalesce(count, 0) AS members_met",
        "product AS expected_gain",
        f"{factor_weight}D AS factor_trust",
    )
    return with_profile(signings, players, "player_name", "player_role", sizes=ranked)
