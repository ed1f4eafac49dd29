"""Forecast how much chemistry two players gain per shared match, from the pair tables of earlier seasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.analytics.chemistry import PAIR_KEYS
from pitchside.analytics.register import player_ids
from pitchside.files import materialize
from pitchside.functions.metrics import INITIAL_CHEMISTRY
from pitchside.models.affinity import AffinityModel
from pitchside.operators.joins import lookup_join
from pitchside.operators.picks import first_per_key

# Several seasons give each player hundreds of partners, so the factors need less regularisation than for one season.
ITERATIONS = 8
REGULARISATION = 0.08


def past_gains(records: DataFrame, players: DataFrame) -> DataFrame:
    """Return total `meetings` and mean chemistry `gain` per meeting across seasons for each pair of registered players.

    A valid record has two distinct players, a positive meeting count and finite chemistry. Valid records are
    deduplicated by season and unordered pair, keeping the first by `record_no`.
    """
    valid_df = records.filter(
        "player_a != player_b AND meetings > 0 AND abs(chemistry) < double('inf')"
    )
    normalised = valid_df.selectExpr(
        "*", "least(player_a, player_b) AS p1", "greatest(player_a, player_b) AS p2"
    )
    deduplicated = first_per_key(
        normalised.drop("player_a", "player_b"), ["season", *PAIR_KEYS], "record_no"
    )
    gain = F.expr(f"sum(chemistry - {INITIAL_CHEMISTRY}D) / sum(meetings) AS gain")
    gains = deduplicated.groupBy(*PAIR_KEYS).agg(
        F.sum("meetings").alias("meetings"), gain
    )
    for join_key in PAIR_KEYS:
        gains = lookup_join(
            gains,
            player_ids(players).toDF(join_key),
            [join_key],
            "left_semi",
            sizes=normalised,
        )
    return gains.select(*PAIR_KEYS, "meetings", "gain")


def fit_gains(gains: DataFrame) -> AffinityModel:
    """Fit an affinity model that predicts the expected gain for any pair of players, including unseen pairs."""
    return AffinityModel.fit(
        gains.withColumnRenamed("gain", "affinity"), ITERATIONS, REGULARISATION
    )


def backtest_gains(records: DataFrame, players: DataFrame) -> DataFrame:
    """Return `predicted_gain` for held-out pairs (ids equal modulo 5), using a model trained on all other pairs."""
    gains = materialize(past_gains(records, players))
    is_holdout = F.expr("pmod(p1, 5) = pmod(p2, 5)")
    forecast = fit_gains(gains.filter(~is_holdout)).predict(gains.filter(is_holdout))
    return forecast.selectExpr(*gains.columns, "expected AS predicted_gain")
