"""Graph analytics on the network of teammates with good chemistry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.analytics.chemistry import PAIR_KEYS
from pitchside.files import materialize
from pitchside.functions.metrics import INITIAL_CHEMISTRY
from pitchside.operators import graph
from pitchside.operators.communities import refine_communities
from pitchside.operators.components import with_components

# The initial chemistry plus a tolerance for floating-point error.
GOOD_CHEMISTRY_THRESHOLD = 0.500000001
MIN_MATCHES_TOGETHER = 3


def _filter_good_pairs(chemistry: DataFrame, min_matches: int) -> DataFrame:
    return chemistry.filter(
        (F.col("n_together") >= min_matches)
        & (F.col("chemistry") > GOOD_CHEMISTRY_THRESHOLD)
    )


def build_strong_edges(chemistry: DataFrame) -> DataFrame:
    """Build chemistry-weighted edges for pairs with good chemistry and at least three matches as teammates."""
    return materialize(
        _filter_good_pairs(chemistry, MIN_MATCHES_TOGETHER).selectExpr(
            *PAIR_KEYS, "chemistry AS weight"
        )
    )


def build_teammate_edges(chemistry: DataFrame) -> DataFrame:
    """Build edges between teammates with good chemistry, weighted by chemistry minus its initial value."""
    return materialize(
        _filter_good_pairs(chemistry, 1).selectExpr(
            *PAIR_KEYS, f"chemistry - {INITIAL_CHEMISTRY}D AS weight"
        )
    )


def find_triangles(chemistry: DataFrame) -> DataFrame:
    """Find all triangles of players in the strong-edge graph."""
    return graph.triangles(build_strong_edges(chemistry)).selectExpr(
        "nodes[0] AS p1",
        "nodes[1] AS p2",
        "nodes[2] AS p3",
        "(weights[0] + weights[1] + weights[2]) / 3 AS mean_chemistry",
        "array_min(weights) AS min_chemistry",
    )


def find_player_components(chemistry: DataFrame, history: DataFrame) -> DataFrame:
    """Find each rated player's connected component in the strong-edge graph."""
    edges = build_strong_edges(chemistry)
    nodes = (
        history.selectExpr("player_id AS node")
        .distinct()
        .join(graph.weighted_degrees(edges), "node", "left")
    )
    return with_components(nodes, edges).selectExpr(
        "node AS player_id",
        "component AS group_id",
        "size AS group_size",
        "coalesce(degree, 0) AS n_bonds",
    )


def compute_player_pagerank(
    chemistry: DataFrame, n_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank centrality for each player in the teammate graph."""
    return graph.page_rank(
        build_teammate_edges(chemistry), n_iterations, damping
    ).selectExpr(
        "node AS player_id",
        "degree AS n_links",
        "volume AS total_weight",
        "score AS influence",
    )


def communities(chemistry: DataFrame, ratings: DataFrame) -> DataFrame:
    """Detect dense, connected communities. Starting from current clubs, move players and merge groups to convergence."""
    edges = build_teammate_edges(chemistry)
    assignments = refine_communities(
        edges, ratings.selectExpr("player_id AS node", "team_id AS label")
    )
    return assignments.join(graph.weighted_degrees(edges), "node").selectExpr(
        "node AS player_id",
        "degree AS n_links",
        "component AS community_id",
        "size AS community_size",
    )
