"""Forecast player performances and match outcomes.

Models are trained on matches before a cut-off and predict the rest. Features use only information available at
kickoff: the starting line-ups and those players' earlier matches.
"""

from datetime import UTC, datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.analytics.chemistry import compute_prematch_strength
from pitchside.analytics.ratings import opponents_mean
from pitchside.analytics.sheets import explode_team_sheets
from pitchside.files import materialize
from pitchside.functions.metrics import INITIAL_CHEMISTRY, INITIAL_RATING
from pitchside.models.fitting import predict_class_probabilities, feature_vector
from pitchside.operators.scan import OrderedGroups, RunningSum

CUT_OFF = datetime(2024, 2, 1, tzinfo=UTC)
OUTCOMES = ("home", "draw", "away")

# Form is smoothed with this many pseudo-observations at the initial rating. Their weight falls as starts accumulate.
PRIOR_STARTS = 4

_PERFORMANCE_FEATURES = ("prev_rating", "form", "novelty", "team_form", "opponent_form")
_OUTCOME_FEATURES = ("mean_rating", "mean_chemistry", "team_form")


def starter_form(history: DataFrame) -> DataFrame:
    """Return starters with `form` (smoothed mean performance in earlier starts) and `novelty` (weight of the prior)."""
    running_totals = OrderedGroups.of(
        history.filter("started"), ["player_id"], ["match_no"]
    ).scan(
        starts=RunningSum("1", inclusive=False),
        performed=RunningSum("player_perf", inclusive=False),
    )
    return running_totals.rows().selectExpr(
        *history.columns,
        f"(performed + {PRIOR_STARTS * INITIAL_RATING}D) / (starts + {PRIOR_STARTS}) AS form",
        f"{PRIOR_STARTS} / (starts + {PRIOR_STARTS}) AS novelty",
    )


def forecast_performances(history: DataFrame, cut_off: datetime = CUT_OFF) -> DataFrame:
    """Return each starter's actual performance and ridge regression forecast for matches at or after the cut-off."""
    team_features = {
        "team_form": F.avg("form").over(Window.partitionBy("match_id", "team_id")),
        "opponent_form": opponents_mean("form", otherwise=INITIAL_RATING),
    }
    features_df = materialize(
        starter_form(history).repartition("match_id").withColumns(team_features)
    )
    train_df = features_df.filter(F.col("kickoff") < cut_off)
    min_perf, max_perf = train_df.agg(
        F.min("player_perf"), F.max("player_perf")
    ).first()
    if min_perf == max_perf:
        forecast = F.lit(INITIAL_RATING if min_perf is None else min_perf)
    else:
        examples = train_df.select(feature_vector(_PERFORMANCE_FEATURES), "player_perf")
        model = LinearRegression(
            labelCol="player_perf", regParam=0.001, solver="normal"
        ).fit(examples)
        weights = zip(
            _PERFORMANCE_FEATURES, model.coefficients.toArray().tolist(), strict=True
        )
        terms = [F.col(name) * weight for name, weight in weights]
        # Round off floating-point noise that depends on task completion order.
        forecast = F.round(sum(terms, F.lit(model.intercept)), 9)
    test_df = features_df.filter(F.col("kickoff") >= cut_off)
    return test_df.select(
        "match_id", "player_id", "player_perf", forecast.alias("predicted_perf")
    )


def _match_features(history: DataFrame, matches: DataFrame) -> DataFrame:
    """Build home-minus-away features for matches with one home and one away team, both with starters and a score."""
    team_form = (
        starter_form(history)
        .groupBy("match_id", "team_id")
        .agg(F.avg("form").alias("team_form"))
    )
    sides = (
        explode_team_sheets(matches.filter("size(teams_data) = 2"))
        .filter("side IN ('home', 'away') AND score IS NOT NULL")
        .join(
            compute_prematch_strength(history).fillna(
                {"mean_chemistry": INITIAL_CHEMISTRY}
            ),
            ["match_id", "team_id"],
        )
        .join(team_form, ["match_id", "team_id"])
    )
    diffs = [
        F.expr(f"sum(IF(side = 'home', 1D, -1D) * {name}) AS {name}")
        for name in ("score", *_OUTCOME_FEATURES)
    ]
    return (
        sides.groupBy("match_id", "kickoff")
        .agg(F.expr("min(side) != max(side) AS has_both_sides"), *diffs)
        .filter("has_both_sides")
        .withColumn(
            "outcome",
            F.expr(
                "CASE WHEN score > 0 THEN 'home' WHEN score < 0 THEN 'away' ELSE 'draw' END"
            ),
        )
    )


def forecast_outcomes(
    history: DataFrame, matches: DataFrame, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Return the actual outcome and logistic regression probabilities for each match at or after the cut-off."""
    features_df = materialize(_match_features(materialize(history), matches))
    train_df = features_df.filter(F.col("kickoff") < cut_off)
    test_df = features_df.filter(F.col("kickoff") >= cut_off)
    if train_df.isEmpty():
        scored = test_df.withColumn(
            "probabilities", F.lit([1 / len(OUTCOMES)] * len(OUTCOMES))
        )
    else:
        scored = predict_class_probabilities(
            train_df, test_df, _OUTCOME_FEATURES, "outcome", OUTCOMES
        )
    probability_exprs = [
        f"probabilities[{i}] AS p_{name}" for i, name in enumerate(OUTCOMES)
    ]
    return scored.selectExpr("match_id", "outcome", *probability_exprs)
