"""Per-match player performance and exponentially smoothed ratings (smoothing factor 0.5)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.analytics.counters import MATCH_PLAYER_KEYS
from pitchside.analytics.register import filter_registered_players, player_ids
from pitchside.files import materialize
from pitchside.functions import metrics
from pitchside.functions.events import COUNTERS
from pitchside.functions.metrics import INITIAL_RATING
from pitchside.operators.joins import SaltedFacts, lookup_join
from pitchside.operators.scan import OrderedGroups
from pitchside.operators.smoothing import smooth_exponentially

MATCH_ORDER = ("kickoff", "match_id")
MIN_REGULAR_MATCHES = 5

_STEPS_PER_CHECKPOINT = 3


def appearances(
    participants: DataFrame, counters: DataFrame, players: DataFrame
) -> DataFrame:
    """Return registered participants with their counters (0 if no events), `factor`, `contrib` and `player_perf`."""
    participant_counts = (
        filter_registered_players(participants, players)
        .join(counters, list(MATCH_PLAYER_KEYS), "left")
        .selectExpr(
            *participants.columns,
            *[f"coalesce({name}, 0) AS {name}" for name in COUNTERS],
        )
    )
    ratios = metrics.efficiencies("pass_acc", "duel_eff", "fkick_eff")
    return (
        participant_counts.withColumn(
            "factor", metrics.playing_time_factor(F.col("sub_minute"))
        )
        .withColumn(
            "contrib",
            metrics.contribution(F.col("factor"), *ratios, F.col("shots_on_target")),
        )
        .withColumn(
            "player_perf",
            metrics.performance(F.col("contrib"), F.col("mfoul"), F.col("own_goals")),
        )
    )


def rating_history(
    performances: DataFrame,
    order_by: Sequence[str] = MATCH_ORDER,
    standing: DataFrame | None = None,
) -> DataFrame:
    """Add `match_no`, `prev_rating`, `rating` and `delta` to each performance.

    Ratings continue from `standing` (`player_id`, `rating`) if it is given, and otherwise start at 0.5.
    """
    df = performances
    initial_expr = f"{INITIAL_RATING}D"
    if standing is not None:
        df = lookup_join(
            performances,
            standing.selectExpr("player_id", "rating AS standing"),
            ["player_id"],
            "left",
        )
        initial_expr = f"coalesce(standing, {initial_expr})"
    smoothed = smooth_exponentially(
        OrderedGroups.of(df, ["player_id"], order_by, performances),
        "player_perf",
        initial_expr,
    )
    return smoothed.selectExpr(
        *performances.columns,
        "step AS match_no",
        "before AS prev_rating",
        "after AS rating",
    ).withColumn("delta", metrics.rating_delta(F.col("prev_rating"), F.col("rating")))


def get_latest_ratings(history: DataFrame) -> DataFrame:
    """Return each player's match count and latest match ID, team and rating from a rating history."""
    return history.groupBy("player_id").agg(
        F.expr("count(*) AS n_matches"),
        F.expr("max_by(match_id, match_no) AS last_match_id"),
        F.expr("max_by(team_id, match_no) AS team_id"),
        F.expr("max_by(rating, match_no) AS rating"),
    )


def get_current_ratings(history: DataFrame, players: DataFrame) -> DataFrame:
    """Return every registered player's latest rating, or the initial rating if they have not played."""
    ratings = player_ids(players).join(get_latest_ratings(history), "player_id", "left")
    return ratings.fillna({"n_matches": 0, "rating": INITIAL_RATING})


def opponents_mean(column: str, otherwise: float) -> Column:
    """Average a column over the other teams in the match. Each window is bounded by the size of one match header."""
    match_window = Window.partitionBy("match_id")
    team_window = Window.partitionBy("match_id", "team_id")
    return metrics.safe_divide(
        F.sum(column).over(match_window) - F.sum(column).over(team_window),
        F.count("*").over(match_window) - F.count("*").over(team_window),
        otherwise,
    )


def compute_opponent_adjusted_performance(
    performances: DataFrame, iterations: int = 10, weight: float = 0.5
) -> DataFrame:
    """Compute each player's mean performance, adjusted for opponent strength relative to the global mean.

    Strength is itself the adjusted performance, so it is estimated with `iterations` rounds of fixed-point iteration.
    """
    global_mean = performances.agg(F.avg("player_perf")).first()[0] or 0.0
    salted_facts = SaltedFacts(
        performances.select(*MATCH_PLAYER_KEYS, "team_id", "player_perf"), ["player_id"]
    )
    adjusted_perf = (
        F.col("player_perf")
        + weight * (opponents_mean("strength", global_mean) - global_mean)
    ).alias("credited")
    player_means = performances.groupBy("player_id").agg(
        F.count("*").alias("n_matches"), F.avg("player_perf").alias("mean_perf")
    )
    strengths = player_means.selectExpr("player_id", "mean_perf AS strength")
    for iteration in range(1, iterations + 1):
        adjusted = salted_facts.join(strengths, strategy="shuffle_hash").select(
            "player_id", adjusted_perf
        )
        strengths = adjusted.groupBy("player_id").agg(
            F.avg("credited").alias("strength")
        )
        if iteration % _STEPS_PER_CHECKPOINT == 0:
            strengths = materialize(strengths)
    return player_means.join(
        strengths.withColumnRenamed("strength", "adjusted_perf"), "player_id"
    )
