"""Player similarity search, style clustering and role classification based on season metrics."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.analytics.counters import STYLE_METRICS
from pitchside.analytics.ratings import MIN_REGULAR_MATCHES
from pitchside.analytics.register import ROLES, get_profiles
from pitchside.files import materialize
from pitchside.functions.metrics import INITIAL_RATING
from pitchside.models.fitting import predict_class_probabilities, feature_vector
from pitchside.operators.neighbours import nearest_neighbours
from pitchside.session import shuffle_partitions

STYLES = 5
# Minimum actions per player for clustering, and for similarity search or role classification, respectively.
MIN_ACTIONS = 10
MIN_RELIABLE_ACTIONS = 50
DEFAULT_ROLE = "MD"

_K_MEANS_INIT_MODES = ("k-means||", "k-means||", "random")
_ROLE_FEATURES = tuple(name for name in STYLE_METRICS if name.endswith("_share"))


def similar_players(metrics: DataFrame, count: int = 5) -> DataFrame:
    """Find each regular player's nearest neighbours by season metrics."""
    regulars = metrics.filter(F.col("n_actions") >= MIN_RELIABLE_ACTIONS)
    points = regulars.select(
        F.col("player_id").alias("id"), F.array(*STYLE_METRICS).alias("vector")
    )
    neighbours = nearest_neighbours(points, count)
    return neighbours.selectExpr(
        "id AS player_id", "place", "neighbour AS similar_id", "distance"
    )


def _fit_styles(players: DataFrame, n_clusters: int) -> KMeansModel:
    """Return the best of several k-means fits on the distinct vectors, partitioned and sorted for reproducibility."""
    vectors = (
        players.groupBy(*STYLE_METRICS)
        .count()
        .repartition(shuffle_partitions(players.sparkSession), *STYLE_METRICS)
        .sortWithinPartitions(*STYLE_METRICS)
        .select(feature_vector(STYLE_METRICS), "count")
        .persist()
    )
    try:
        models = [
            KMeans(
                k=n_clusters,
                weightCol="count",
                initMode=init_mode,
                seed=seed,
                maxIter=30,
                tol=3e-3,
            ).fit(vectors)
            for seed, init_mode in enumerate(_K_MEANS_INIT_MODES)
        ]
        return min(
            models,
            key=lambda m: (
                m.summary.clusterSizes.count(0),
                float(f"{m.summary.trainingCost:.9g}"),
            ),
        )
    finally:
        vectors.unpersist()


def style_clusters(metrics: DataFrame, n_clusters: int = STYLES) -> DataFrame:
    """Assign each player to a style cluster and compute their distance to its centroid."""
    players = materialize(metrics.filter(F.col("n_actions") >= MIN_ACTIONS))
    if players.isEmpty():
        return players.selectExpr(
            "player_id", "n_actions", "0 AS cluster_id", "0D AS distance"
        )
    model = _fit_styles(players, n_clusters).setPredictionCol("cluster_id")
    clustered = model.transform(players.select("*", feature_vector(STYLE_METRICS)))
    centroids = clustered.groupBy("cluster_id").agg(
        *[F.avg(name).alias(f"mean_{name}") for name in STYLE_METRICS]
    )
    squared_distance = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in STYLE_METRICS
    )
    # Safe to broadcast: there is one centroid per cluster.
    return clustered.join(F.broadcast(centroids), "cluster_id").selectExpr(
        "player_id", "n_actions", "cluster_id", f"sqrt({squared_distance}) AS distance"
    )


def cold_start_ratings(clusters: DataFrame, ratings: DataFrame) -> DataFrame:
    """Impute ratings for players with few matches using the mean rating of established players in their cluster."""
    rated_players = materialize(
        clusters.join(ratings, "player_id").selectExpr(
            "player_id",
            "cluster_id",
            "n_matches",
            f"n_matches >= {MIN_REGULAR_MATCHES} AS established",
            "rating",
        )
    )
    established = rated_players.filter("established")
    cluster_ratings = established.groupBy("cluster_id").agg(
        F.avg("rating").alias("style_rating")
    )
    fallback = F.coalesce(
        "style_rating", established.agg(F.avg("rating")).scalar(), F.lit(INITIAL_RATING)
    )
    # Safe to broadcast: there is one row per cluster.
    return rated_players.join(
        F.broadcast(cluster_ratings), "cluster_id", "left"
    ).select(
        *rated_players.columns,
        F.when(F.col("established"), F.col("rating"))
        .otherwise(fallback)
        .alias("estimated_rating"),
    )


def classify_roles(metrics: DataFrame, players: DataFrame) -> DataFrame:
    """Predict each regular player's role from their distribution of actions.

    Every regular player gets a prediction. One fifth are `held_out` of training so accuracy can be evaluated.
    """
    regulars = metrics.filter(F.col("n_actions") >= MIN_RELIABLE_ACTIONS).join(
        get_profiles(players, "player_role"), "player_id"
    )
    samples = materialize(
        regulars.select(
            "player_id",
            F.when(F.col("player_role").isin(*ROLES), F.col("player_role")).alias(
                "known_role"
            ),
            F.expr("player_id % 5 = 0 AS held_out"),
            *_ROLE_FEATURES,
        )
    )
    training = samples.filter("known_role IS NOT NULL AND NOT held_out")
    predicted_role = F.lit(DEFAULT_ROLE)
    if not training.isEmpty():
        samples = predict_class_probabilities(
            training, samples, _ROLE_FEATURES, "known_role", ROLES
        )
        argmax_idx = F.expr(
            "int(array_position(probabilities, array_max(probabilities)))"
        )
        predicted_role = F.element_at(F.lit(list(ROLES)), argmax_idx)
    return samples.select(
        "player_id", "known_role", "held_out", predicted_role.alias("predicted_role")
    )
